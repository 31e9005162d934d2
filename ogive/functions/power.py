"""SQL expressions for the Box-Cox and Yeo-Johnson power transforms and their inverses."""

from ogive.functions.sql import literal


def _box_cox_from_log(log_x: str, power: float) -> str:
    return f"(expm1({literal(power)} * {log_x}) / {literal(power)})" if power else log_x


def _box_cox_to_log(value: str, power: float) -> str:
    return f"(log1p({literal(power)} * {value}) / {literal(power)})" if power else value


def box_cox(x: str, power: float) -> str:
    """Apply the Box-Cox transform: ``(x^power - 1) / power``, or ``ln x`` when ``power`` is 0."""
    return _box_cox_from_log(f"ln({x})", power)


def inverse_box_cox(y: str, power: float) -> str:
    """Invert :func:`box_cox`. Values outside its range become null."""
    return f"exp({_box_cox_to_log(y, power)})"


def yeo_johnson(x: str, power: float) -> str:
    """Apply the Yeo-Johnson transform: Box-Cox of ``1 + x``, mirrored with power ``2 - power`` for negative ``x``."""
    positive_branch = _box_cox_from_log(f"log1p({x})", power)
    negative_branch = _box_cox_from_log(f"log1p(-{x})", 2 - power)
    return f"IF({x} >= 0, {positive_branch}, -{negative_branch})"


def inverse_yeo_johnson(y: str, power: float) -> str:
    """Invert :func:`yeo_johnson`. Values outside its range become null."""
    positive_branch = _box_cox_to_log(y, power)
    negative_branch = _box_cox_to_log(f"(-{y})", 2 - power)
    return f"IF({y} >= 0, expm1({positive_branch}), -expm1({negative_branch}))"

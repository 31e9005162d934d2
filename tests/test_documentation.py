import re
from pathlib import Path

ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark, small_data_dir, tmp_path, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(
        example,
        {"spark": spark, "data_dir": small_data_dir, "output_dir": str(tmp_path)},
    )
    assert "decision_tree" in capsys.readouterr().out

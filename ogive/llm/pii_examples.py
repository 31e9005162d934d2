"""Synthetic training sentences for the default PII model. All names and numbers are generated from templates."""

import random
import re
import string

from ogive.llm.pii_features import TITLES
from ogive.llm.pii_patterns import passes_luhn

# Template placeholders: # is a digit, ^ an uppercase letter, <word> a lowercase word, <Word> a capitalised word,
# <byte> an integer from 0 to 255, and <number> a positive integer of up to four digits.
_ENTITY_TEMPLATES = {
    "ip": ["<byte>.<byte>.<byte>.<byte>"],
    "card": [
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        *(
            "+# (###) ###-####",
            "+# ### ### ####",
            "+#-###-###-####",
            "+## ## #### ####",
            "+## # ## ## ## ##",
        ),
        *(
            "+###########",
            "+############",
            "+## ### #######",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ),
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^####################",
        "^^## ^^^^ #### #### #### ##",
    ],
    "name": [
        "<Word>",
        "<Word> <Word>",
        "<Word> <Word>",
        "<Word> <Word>-<Word>",
        "^. <Word>",
    ],
}
_MAILBOX_TEMPLATES = (
    "<word>",
    "<word>.<word>",
    "<word>##",
    "<word>_<word>",
    "<Word>.<Word>",
    "<word>.<number>",
    "<word>+<word>",
)
_HOST_TEMPLATES = ("<word>", "<word>.<word>", "<word>-<word>", "<word>#.<word>")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
)

# Context words that commonly precede each entity type.
_CONTEXT_CUES = {
    "email": ("email", "mail to", "contact:", "write to"),
    "ip": ("ip", "host", "address", "from"),
    "card": ("card", "card number", "paid with", "visa"),
    "phone": ("phone", "call", "tel:", "fax"),
    "ssn": ("SSN", "SSN:", "social security number"),
    "iban": ("IBAN", "IBAN:", "account"),
    "address": ("at", "lives at", "address:", "ship to"),
}
# Hard negatives: numbers and symbols that resemble PII but identify no one.
_NEGATIVE_TEMPLATES = (
    *(
        "<number>",
        "<number> <number>",
        "<number>.##",
        "$<number>.##",
        "<number>,###",
        "<number>,###,###",
        "<number>%",
    ),
    *(
        "+<number>",
        "+<number>.##",
        "-<number>",
        "<number>+<number>",
        "+##:##",
        "<number>-<number>",
        "<number>/<number>",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "####-##-## ##:##:##",
        "####-####",
        "(####)",
        "[<number>]",
    ),
    *(
        "#.#",
        "#.#.#",
        "v#.##.#",
        "version #.#.#.#",
        "9##.3##.<byte>.<byte>",
        "<byte>.<byte>.<byte>",
        "ISBN ###-#-##-######-#",
    ),
    *(
        "order ######",
        "id ##########",
        "#############",
        "^^-####",
        "<word>#<word>##",
        "^^^^#^^##^^^#^^^",
        "####################",
    ),
    *(
        "<Word> <number>",
        "<number> <Word>",
        "#### <Word> <Word>",
        "<Word> <number>, ####",
        "^^ ^^-^^ #.#",
        "<Word> #.#",
    ),
    *(
        "@<word>",
        "<number> @ $<number>",
        "<word>@#.#.#",
        "<word> @ <word>",
        "<word>=##<word>###<word>#",
    ),
)

AnnotatedSentence = tuple[str, list[tuple[str, int, int]]]


def generate_annotated_sentences(count: int, seed: int = 0) -> list[AnnotatedSentence]:
    """Generate ``count`` texts with ``(kind, start, end)`` spans, mixing PII with filler words and hard negatives."""
    rng = random.Random(seed)
    return [_sentence(rng) for _ in range(count)]


def _sentence(rng: random.Random) -> AnnotatedSentence:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*_CONTEXT_CUES, "name", "email", "phone"])
        if rng.random() < 0.45:
            text += (
                _generate_card_number(rng, valid=False)
                if rng.random() < 0.1
                else _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
            )
        else:
            if kind == "name":
                text += rng.choice(TITLES) + rng.choice([" ", ". "])
            elif rng.random() < 0.3:
                text += rng.choice(_CONTEXT_CUES[kind]) + " "
            value = _generate_entity_value(kind, rng)
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + (
                _fill_template(" <word>", rng)
                if kind == "name" and rng.random() < 0.7
                else ""
            )
        text += rng.choice(
            [" ", " ", " ", ". ", ", ", ") ", '" ', "; "]
        ) + _generate_filler(rng)
    return text, spans


def _generate_filler(rng: random.Random) -> str:
    word_templates = rng.choices(
        ["<word> ", "<Word> ", "<word>. ", "<word>, ", "^^^ "],
        [10, 2, 1, 1, 0.3],
        k=rng.randint(0, 3),
    )
    return (
        _fill_template("".join(word_templates), rng)
        + rng.choices(["", "(", '"', ":"], [20, 1, 1, 1])[0]
    )


def _generate_entity_value(kind: str, rng: random.Random) -> str:
    if kind == "card":
        return _generate_card_number(rng, valid=True)
    if kind == "address":
        return _fill_template(
            f"<number> {'<Word> ' * rng.randint(1, 2)}", rng
        ) + rng.choice(_STREET_SUFFIXES)
    if kind == "email":
        at, dot = rng.choices(
            [("@", "."), (" [at] ", " [dot] "), ("(at)", "."), (" [at] ", ".")],
            [9, 1, 1, 1],
        )[0]
        host = (
            f"{rng.choice(_HOST_TEMPLATES)}.{rng.choice(_TOP_LEVEL_DOMAINS)}".replace(
                ".", dot
            )
        )
        return _fill_template(rng.choice(_MAILBOX_TEMPLATES) + at + host, rng)
    return _fill_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    while (
        passes_luhn(
            number := _fill_template(rng.choice(_ENTITY_TEMPLATES["card"]), rng)
        )
        != valid
    ):
        continue
    return number


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "<word>": generate_word,
        "<Word>": lambda: generate_word().capitalize(),
        "<byte>": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "<number>": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
    }
    return re.sub(r"[#^]|<\w+>", lambda match: generators[match[0]](), template)

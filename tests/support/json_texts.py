"""Generate valid and corrupt JSON documents, with reference results from Python's parser."""

import json
import random

# Strings that resemble JSON syntax, end in a backslash or act as line breaks in some readers.
_STRINGS = [
    "",
    "data",
    "a,b",
    '"data":[',
    "]},{",
    "\\",
    '\\"',
    "é\n日本 👩",
    "\u2028\x85",
    "x:y",
]
_SCALARS = [None, True, 0, -1.5, 2**64 - 1, *_STRINGS]
_CORRUPTION_FRAGMENTS = [
    *'[]{},:"\\ x',
    "",
    "",
    ",,",
    "]}",
    ',"data":7',
    ',"x":[',
    "\n",
]


def random_json_value(rng: random.Random, depth: int) -> object:
    kind = rng.randrange(4) if depth else 0
    if kind == 0:
        return rng.choice(_SCALARS)
    values = [
        random_json_value(rng, depth - 1) for _ in range(rng.choice((0, 1, 1, 2, 3)))
    ]
    return values if kind == 1 else {rng.choice(_STRINGS): value for value in values}


def random_json_document(rng: random.Random) -> str:
    """Generate valid JSON, usually a top-level array or an envelope that may have duplicate keys."""

    def to_json(value: object) -> str:
        indent = rng.choice((None, None, 1, "\t"))
        text = json.dumps(value, indent=indent, ensure_ascii=rng.random() < 0.5)
        return text.replace("\n", rng.choice(("\n", "\r\n")))

    def random_payload() -> str:
        records = [
            random_json_value(rng, rng.choice((2, 3, 12)))
            for _ in range(rng.randrange(6))
        ]
        return to_json(records if rng.random() < 0.8 else random_json_value(rng, 4))

    if rng.random() < 0.3:
        return f" {random_payload()}\n"
    keys = rng.choices(
        ['"data"', '"data"', '"d\\u0061ta"', '"meta"', '"x\\"data"', '""'], k=3
    )
    return (
        "{"
        + ",".join(f"{key} : {random_payload()}" for key in keys[: rng.randint(1, 3)])
        + "}"
    )


def corrupt_text(text: str, rng: random.Random) -> str:
    """Apply one small random edit, which usually makes the JSON invalid."""
    index = rng.choice((rng.randrange(len(text) + 1), len(text)))
    return (
        text[:index]
        + rng.choice(_CORRUPTION_FRAGMENTS)
        + text[index + rng.randrange(2) :]
    )


def make_valid_and_corrupt_documents(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    valid_docs = [random_json_document(rng) for _ in range(count)]
    return valid_docs + [corrupt_text(text, rng) for text in valid_docs]


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except json.JSONDecodeError:
        return False
    return True


def plain_elements(text: str) -> list:
    """Return the ``data`` array or top-level array, or ``[]`` if absent or the JSON is invalid."""
    document = json.loads(text) if is_json(text) else None
    elements = document.get("data") if isinstance(document, dict) else document
    return elements if isinstance(elements, list) else []

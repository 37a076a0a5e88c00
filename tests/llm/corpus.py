"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id hash rank document place pos col lines fingerprint digest head score position "
    "number draw size url _block _word0 _band coded a.b "
    "block variant term shard part words rows first decoded id_bytes"
).split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "x",
    "two  spaces, then trailing  ",
    "Straße İstanbul ΣΊΣΥΦΟΣ naïve e\u0301",
    "日本語のテキスト、空白なし。" * 9,
    "emoji 👩\u200d👩\u200d👧 and \U0010ffff and \u0558 and \U00011de0",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand\x1cseparators\x85next\xa0hard\u2003em \xa0 a",
    "nul\x00inside \u2581 \u2047 <unk> <s>",
    "it's we'll THEY'RE 'tis 12345 3.14 a,b.c\nd\n\ne \nf\n g",
    "before \n <|endoftext|> after  <|endoftext|>",
    "a" * 5000,
]

# Maps each page's HTML to its expected main text.
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<html><head><title>Only a title</title></head><body> <!-- none --> </body></html>": "",
    "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Cut <a hre": (
        "A & B\nOne two.\nCut"
    ),
    "<article><p>Unknown <![if x]>sections and &#"
    + "9" * 5000
    + "; references.</p></article>": (
        "Unknown sections and \N{REPLACEMENT CHARACTER} references."
    ),
    "</p></div><article><p>Stray end tags, and \U0001f469.</b></article></article>": (
        "Stray end tags, and \U0001f469."
    ),
}


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstk", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, edits: int = 1) -> str:
    """Return the text after ``edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def write_corpus(data_dir: Path, empty: bool = False) -> str:
    """Write Parquet tables with nulls, duplicates and edge cases, or with no rows if ``empty``."""
    texts = [
        None,
        None,
        *EDGE_CASE_TEXTS,
        random_text(1, 60_000),
        *(random_text(seed % 9, 40) for seed in range(30)),
    ]
    ids = range(len(texts))
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "HTTP://WWW.Example.COM/en/x",
        "a://x.net/es/?q#f",
    ] * 2
    vectors = [
        None,
        [None, 1.0],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
        *[[0.5, -0.25]] * 30,
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": pa.array([None] * len(texts), pa.string()),
            "source": [["b", None, "a", "É"][doc_id % 4] for doc_id in ids],
        },
        "labels": {
            "doc_id": [None, 999, 20, 20, *ids],
            "quality": [1, 0, 1, None, *(int(len(text or "") > 9) for text in texts)],
            "toxic": [1, 0, None, 1, *(doc_id % 2 for doc_id in ids)],
        },
        "pages": {
            "page_id": [*range(len(urls) - 1), 4],
            "url": urls,
            "html": [*EDGE_CASE_PAGES] * 2,
        },
        "benchmark": {
            "item_id": range(5),
            "text": [None, "", random_text(3, 9), "TWO Spaces X", "é"],
        },
        "embeddings": {
            "vec_id": range(0, 10 * len(vectors), 10),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
    return str(data_dir)

"""Small test corpora and helpers. All texts are synthetic, including the malformed ones."""

import random
from collections import Counter
from contextlib import contextmanager

from pyspark.sql.functions import lit

from tests.support import collect_dicts, make_df, physical_plan, recorded_writes

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "  two  spaces   between ",
    "12345 !!! 67",
    "It's DON'T., ... end.\nNext,line",
    "İstanbul ΟΔΟΣ Straße \N{KELVIN SIGN}elvin e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト 😀😀 no\N{NO-BREAK SPACE}break a\x00b\x1cc\x85d",
    "<|endoftext|> <s>x</s> a▁▁b ▁",
    "x" * 20_000,
    "long text, " * 30_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "label",
        "position",
        "spans",
        "start",
        "length",
        "node",
        "shard",
        "fingerprint",
    ),
    *("matches", "pieces", "secrets", "labels", "n_tokens", "document", "_salt", "a.b"),
)


def make_documents(spark, texts, langs=None, ids=None):
    texts = list(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text, lang in zip(
            ids or range(len(texts)), texts, langs or [None] * len(texts)
        )
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def make_edge_case_documents(spark):
    """Return `EDGE_CASE_TEXTS` keyed by index, plus a duplicate, a null ID and conflicting columns."""
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "a", "no id"],
        ids=[*range(len(EDGE_CASE_TEXTS)), 4, None],
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("own")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def apply_and_assert_passthrough(spark, operator):
    """Apply an operator that adds columns, assert the others are unchanged and return its rows."""
    docs = make_edge_case_documents(spark)
    invalid_utf8_df = docs.limit(1).withColumn(
        "text", lit(b"bad \xff\xc3 bytes").cast("string")
    )
    assert len(operator(invalid_utf8_df).drop("text").collect()) == 1
    assert operator(make_documents(spark, [])).collect() == []

    added_columns = operator(docs.select("text")).columns[1:]
    rows = collect_dicts(operator(docs))
    passthrough_columns = [name for name in docs.columns if name not in added_columns]
    assert list(rows[0]) == passthrough_columns + added_columns
    before, after = (
        Counter(tuple(map(row.get, passthrough_columns)) for row in records)
        for records in (collect_dicts(docs), rows)
    )
    assert before == after
    return rows


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ne", "ri", "so", "lu", "mi", "ka", "de", "po", "ven"),
):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def components_of(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def without_python():
    """Assert that no DataFrame written in the block or added to the list uses Python UDFs or RDDs."""
    with recorded_writes() as dfs:
        yield dfs
    for plan in map(physical_plan, dfs):
        assert not any(
            node in plan
            for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
        )

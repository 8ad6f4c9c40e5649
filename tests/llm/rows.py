"""Builders for small test DataFrames. All text is synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at".split(),
    "bb": "sch ung ein ich keit ü ö pf tz ge".split(),
    "cc": "eau ou oi è é que ment aux ç elle".split(),
    "dd": "ка ро ни то ва ли ст де му жи".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row _salt blob content copies found fingerprint component_id group host ids key lang_pred member page path
place priority score shard size sketch source_key spans start taken vector weight wrapper""".split()


def generate_text(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


# Covers nulls, empty and whitespace-only text, very long text, and duplicate rows and IDs.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (5, "ÉTÉ two  WORDS"),
    (6, "𠮷 é 42 !!"),
    (7, generate_text(7, 30_000)),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (8, generate_text(80)),
    (None, generate_text(9)),
    (-(2**62), generate_text(10)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``doc_id, text`` and optional ``lang, source``, adding conflicting columns."""
    return with_conflicting_columns(
        table(spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENTS)
    )


def make_pages_df(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, PAGES))


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json")


def find_column_shuffles(df: DataFrame, column: str) -> list[str]:
    """Return the partitioning of each planned shuffle that includes ``column`` or an aggregate of it."""

    def visit_children(node) -> list[str]:
        children = node.children()
        return [
            partitioning
            for i in range(children.size())
            for partitioning in visit(children.apply(i))
        ]

    def visit(node) -> list[str]:
        shuffles_column = (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
        return [
            node.outputPartitioning().toString()
        ] * shuffles_column + visit_children(node)

    return visit(df._jdf.queryExecution().executedPlan().initialPlan())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))

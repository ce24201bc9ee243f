"""Small made-up documents for the tests, with odd rows among them."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, bucket string, text_a int, id int, features string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "Re", "tu", "é", "sen"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, white space, special tokens' strings, accents, other scripts and a very long text."""
    long = " ".join(words(random.Random(5), 30_000))
    return [
        None, "", " ", "\n\t", "one", "two words", "a  double  space ", " lead", "x\n y\r\nz", "<|endoftext|> in <|startoftext|>text",
        "don't we'll ''s 12.5%", "İstanbul ΣΑΣ ﬁ é", "日本語 テキスト 😀", long, long,
    ]


def table(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """Documents with extra columns whose names the operators use themselves; the last row has a null key."""
    rows = [(first_id + i, t, "x", 1, -1, None) for i, t in enumerate(texts)] + [(None, "a row without a key", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from .samples import CLASHING_COLUMNS

# Keep Hypothesis runs deterministic regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows.

    It adds extra columns named after the operators' internal columns, to check that name collisions are harmless.
    """

    def create_df(rows, columns="doc_id BIGINT, text STRING"):
        schema = to_arrow_schema(StructType.fromDDL(columns))
        df = spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )
        return df.selectExpr(
            "*",
            *(
                f"'extra' AS {name}"
                for name in CLASHING_COLUMNS
                if name not in schema.names
            ),
        )

    return create_df


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that loads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(vocabularies):
    tokenizers = {
        path.name: Tokenizer.from_file(str(path))
        for path in vocabularies.glob("*.json")
    }
    return (
        lambda text, name="word_bpe_49k.json": tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )

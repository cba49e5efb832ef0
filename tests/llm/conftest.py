import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.brute_force import DOCUMENT_SCHEMA
from tests.support import write_parquet


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that builds a Parquet table from tuples; missing trailing values are null."""
    table_ids = count()

    def create_table(rows, schema=DOCUMENT_SCHEMA):
        path = tmp_path / f"table-{next(table_ids)}.parquet"
        write_parquet(path, StructType.fromDDL(schema), rows)
        return spark.read.parquet(str(path))

    return create_table


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

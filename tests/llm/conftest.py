from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import CONFLICTING_COLUMNS

_COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, as Parquet files in a new directory.

    Omitted values are null and omitted tables are empty.
    """

    def write_tables(**rows_by_table: list[tuple]) -> str:
        table_dir = tmp_path_factory.mktemp("tables")
        for name, columns in _COLUMNS.items():
            records = [
                dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
                for row in rows_by_table.get(name, [])
            ]
            schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, "string"))
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_dir / f"{name}.parquet"
            )
        return str(table_dir)

    return write_tables


@pytest.fixture(scope="session")
def stored(data_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a table in the test dataset as row tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
        return list(zip(*table.to_pydict().values()))

    return read_rows

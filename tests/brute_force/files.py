"""Reference implementation of CSV validation and source selection for an in-memory directory tree."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from gaugeline.functions.csv_text import MISSING_TOKENS
from tests.brute_force.text import DECIMAL, clean, split_csv, trim_whitespace

REQUIRED_COLUMNS = ("timestamp", "instrument_id", "reading")


class CsvFile:
    def __init__(self, path: str, content: bytes):
        self.path, self.size = path, len(content)
        self.header = []
        self.records = []
        self.cause = None
        try:
            rows = split_csv(content.decode("utf-8").removeprefix("\ufeff"))
        except UnicodeDecodeError:
            self.cause = "encoding"
        else:
            if rows == []:
                self.cause = "empty"
            elif rows is None or max(map(len, rows)) > len(rows[0]):
                self.cause = "malformed"
            else:
                self.header, *self.records = rows
        self.names = [trim_whitespace(name).lower() for name in self.header]
        self.missing = [name for name in REQUIRED_COLUMNS if name not in self.names]

    @property
    def status(self) -> str:
        if self.cause:
            return "unreadable"
        if self.missing:
            return "ignored" if "reading" in self.missing else "rejected"
        return (
            "qc_output" if {"qc_status", "qc_reason"} & set(self.names) else "candidate"
        )

    @property
    def cells(self) -> list[tuple]:
        padded = (record + [""] * len(self.names) for record in self.records)
        projected = (
            [record[self.names.index(name)] for name in REQUIRED_COLUMNS]
            for record in padded
        )
        return [
            tuple(None if cell in ("", *MISSING_TOKENS) else cell for cell in row)
            for row in projected
        ]

    @property
    def is_epoch(self) -> bool:
        timestamps = [
            trim_whitespace(time) for time, _, _ in self.cells if time is not None
        ]
        return bool(timestamps) and all(map(DECIMAL.fullmatch, timestamps))

    @property
    def readings(self) -> dict[int, tuple]:
        """The valid readings, keyed by 1-based record number."""
        is_epoch = self.is_epoch
        cleaned = enumerate((clean(record, is_epoch) for record in self.cells), start=1)
        return {record_number: reading for record_number, reading in cleaned if reading}


class Tree:
    def __init__(self, files: dict[str, bytes]):
        self.visible = {
            path: files[path]
            for path in sorted(files, key=lambda path: path.split("/"))
            if not any(name.startswith(".") for name in path.split("/"))
        }
        self.csvs = [
            CsvFile(path, content)
            for path, content in self.visible.items()
            if path.lower().endswith(".csv") and not Path(path).name.startswith("~$")
        ]
        self.candidates = [
            file for file in self.csvs if file.status in ("candidate", "qc_output")
        ]
        self.source, self.chosen_by = self._choose()
        self.rivals = [file for file in self.candidates if file is not self.source]
        self.readings = list(self.source.readings.values()) if self.source else []

    def _choose(self) -> tuple[CsvFile | None, str | None]:
        eligible = [
            file for file in self.candidates if file.status == "candidate"
        ] or self.candidates
        for name in ("clean_readings.csv", "readings.csv"):
            if matches := [
                file for file in eligible if Path(file.path).name.lower() == name
            ]:
                return matches[0], name
        return (
            (max(eligible, key=lambda file: (file.size, file.path)), "largest")
            if eligible
            else (None, None)
        )


def load_trees(data_dir: str) -> dict[int, Tree]:
    files_by_tree = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/input_files.parquet").to_pylist():
        files_by_tree[row["tree_id"]][row["file_path"]] = row["file_bytes"]
    return {tree_id: Tree(files) for tree_id, files in files_by_tree.items()}

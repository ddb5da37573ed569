"""Projections and renames: selecting, keying and labelling columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


class MissingColumnError(ValueError):
    """An export lacks a column that a job needs; ``columns`` names them."""

    def __init__(self, message: str, columns: Iterable[str] = ()):
        super().__init__(message)
        self.columns = list(columns)


def select_required(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Keep exactly ``names``, in that order; fail naming any that is missing.

    Extra columns are ignored, and Spark prunes them from the scan.
    """
    names = list(names)
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}", missing)
    return df.select(*names)


def key_by(df: DataFrame, key: str, name: str = "cod") -> DataFrame:
    """Rename the key column so that keys named differently in each export line up."""
    if key == name:
        return df
    return df.withColumnRenamed(key, name)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by mapping, keeping every other column and the order."""
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise MissingColumnError(f"cannot rename missing column(s): {', '.join(missing)}", missing)
    return df.withColumnsRenamed(dict(mapping))

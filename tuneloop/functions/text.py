"""String measures and names, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_units(col: Column) -> Column:
    """Length in UTF-16 code units, as the host measures NVARCHAR: a character
    outside the basic plane counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16LE")) / 2).cast("int")


def strip_id_suffix(name: Column) -> Column:
    """A column name with one trailing ``Id`` removed (DepartmentId -> Department)."""
    return F.regexp_replace(name, "Id$", "")


def index_name(table_name: Column, key_cols: Column) -> Column:
    """``IX_<table>_<key>_<key>...``, each key with a trailing ``Id`` removed."""
    parts = F.transform(key_cols, lambda k: strip_id_suffix(k["name"]))
    return F.concat(F.lit("IX_"), table_name, F.lit("_"), F.array_join(parts, "_"))


def quote_name(name: Column) -> Column:
    """Bracket a name that is not a plain identifier, doubling any ``]``."""
    plain = name.rlike("^[A-Za-z_][A-Za-z0-9_]*$")
    return F.when(plain, name).otherwise(
        F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]")))

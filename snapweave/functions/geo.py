"""GeoJSON parts as column expressions (RFC 7946)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions.json_text import array_or_empty_string, json_member, json_members


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_value(c: Column | str) -> Column:
    """True where a double is present: neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL, since JSON has no NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def key_text(c: Column | str) -> Column:
    """An integer key as the decimal text a JSON document uses as its key."""
    return _col(c).cast("string")


def point_geometry(lon: Column | str, lat: Column | str) -> Column:
    """A GeoJSON Point, longitude first, or NULL when longitude is missing.

    Fields are declared in ascending name order (``coordinates``, ``type``) so
    that the encoded text has sorted keys. Coordinates are copied unrounded.
    """
    lon, lat = _col(lon), _col(lat)
    point = F.struct(F.array(lon, lat).alias("coordinates"), F.lit("Point").alias("type"))
    return F.when(has_value(lon) & has_value(lat), point)


def map_properties(
    cod: Column | str,
    ct: Column | str,
    end: Column | str,
    nome: Column | str,
    tipo: Column | str,
    tipo_cd: Column | str,
) -> Column:
    """The record a school feature carries, fields in ascending name order."""
    return F.struct(
        key_text(cod).alias("cod"),
        _col(ct).alias("ct"),
        _col(end).alias("end"),
        _col(nome).alias("nome"),
        _col(tipo).alias("tipo"),
        _col(tipo_cd).alias("tipo_cd"),
    )


def point_feature(geometry: Column, properties: Column) -> Column:
    """The text of a GeoJSON Feature, with keys sorted at every depth.

    ``ct`` is a JSON array of the contact numbers, or the empty string for a school
    without contacts, as the published map expects. No column type holds both, so the
    feature is put together from the texts of its parts.
    """
    rest = F.struct(*[properties[name].alias(name) for name in ("end", "nome", "tipo", "tipo_cd")])
    return F.concat(
        F.lit("{"), json_member("geometry", geometry),
        F.lit(',"properties":{'), json_member("cod", properties["cod"]),
        F.lit(',"ct":'), array_or_empty_string(properties["ct"]), F.lit(","), json_members(rest),
        F.lit('},"type":"Feature"}'),
    )

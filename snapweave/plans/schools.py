"""The school directory, its contact lists and the school map.

The directory has one row per school; the contacts export one row per contact
device, in export order (``seq``). Contact numbers are folded into an ordered
list per school, joined to the directory, and published as a GeoJSON map of the
located schools and as a JSON document keyed by school code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.geo import has_value, key_text, map_properties, nan_to_null, point_feature, point_geometry
from snapweave.functions.json_text import (
    KEEP_NULLS,
    array_or_empty_string,
    decode_json_string_array,
    encode_json_array,
)
from snapweave.operators import aggregate as agg
from snapweave.operators.joins import join_lists
from snapweave.operators.reshape import rename_columns
from snapweave.plans.documents import feature_collection_sizes, feature_collections, keyed_documents
from snapweave.sources.tables import CONTACTS, SCHOOLS, read_table

# Short names the published documents use for directory and contact columns.
SCHOOL_NAMES = {
    "cd_unidade_educacao": "cod",
    "nm_exibicao_unidade_educacao": "nome",
    "tp_escola": "tipo_cd",
    "sg_tp_escola": "tipo",
    "cd_latitude": "lat",
    "cd_longitude": "lon",
    "endereco_completo": "end",
}
CONTACT_NAMES = {
    "cd_unidade_educacao": "cod",
    "dc_tipo_dispositivo_comunicacao": "tipo",
    "dc_dispositivo": "num",
    "cd_ramal": "ramal",
}


def schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school directory with its short column names."""
    return rename_columns(read_table(spark, tables_dir, SCHOOLS), SCHOOL_NAMES)


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contacts export with its short column names."""
    return rename_columns(read_table(spark, tables_dir, CONTACTS), CONTACT_NAMES)


def rename_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, cod, tipo, num, ramal``: the contacts export renamed, values verbatim."""
    return contacts(spark, tables_dir)


def filter_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows with a latitude (neither NULL nor NaN); longitude not tested."""
    df = read_table(spark, tables_dir, SCHOOLS)
    return df.where(has_value("cd_latitude"))


def key_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school code with the decimal text documents use as its key."""
    df = read_table(spark, tables_dir, SCHOOLS)
    return df.select("seq", F.col("cd_unidade_educacao").alias("cod"), key_text("cd_unidade_educacao").alias("cod_text"))


def contact_lists(contacts_df: DataFrame) -> DataFrame:
    """``(cod, ct)``: per school code its contact numbers in export order."""
    return agg.collect_ordered(contacts_df, "cod", "seq", "num", name="cod", out="ct")


def collect_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school code in the contacts export, its numbers in export order."""
    return contact_lists(contacts(spark, tables_dir))


def contact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school code, its full contact records ``{tipo, num, ramal}`` in export order.

    The record-keeping variant of the contact list: every field of each contact
    row, nulls and repeats kept. Codes unknown to the directory are included.
    """
    df = contacts(spark, tables_dir)
    record = F.struct(F.col("tipo").alias("tipo"), F.col("num").alias("num"), F.col("ramal").alias("ramal"))
    return agg.collect_ordered(df, "cod", "seq", record, name="cod", out="ct")


def encode_json_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school code, its ordered contact numbers as JSON array text."""
    return collect_ordered(spark, tables_dir).select("cod", encode_json_array("ct").alias("ct_json"))


def decode_json_arrays(encoded: DataFrame) -> DataFrame:
    """``(cod, ct_json)`` parsed back into ``(cod, ct)``; bad text fails the job."""
    return encoded.select("cod", decode_json_string_array("ct_json", "contact list").alias("ct"))


def decode_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded contact lists parsed back into typed lists."""
    return decode_json_arrays(encode_json_arrays(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School codes found in more than one row of the directory or the contacts."""
    parts = []
    for name in (SCHOOLS, CONTACTS):
        df = read_table(spark, tables_dir, name)
        parts.append(agg.duplicate_keys(df, "cd_unidade_educacao").select(F.lit(name).alias("source"), "cod", "rows"))
    return parts[0].unionByName(parts[1])


def schools_with_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every directory row with its ordered contact list (NULL without contacts).

    Contacts of codes missing from the directory drop out in the left join.
    """
    joined = join_lists(schools(spark, tables_dir), contact_lists(contacts(spark, tables_dir)), "cod")
    return joined.select("seq", "cod", "nome", "tipo_cd", "tipo", "lat", "lon", "end", "ct")


def join_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every school of the directory with its ordered contact list."""
    return schools_with_contacts(spark, tables_dir)


def default_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school, its contact list as JSON text, or ``""`` without contacts."""
    joined = schools_with_contacts(spark, tables_dir)
    return joined.select("seq", "cod", array_or_empty_string("ct").alias("ct"))


def _located(joined: DataFrame) -> DataFrame:
    return joined.where(has_value("lat"))


def point_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located school, its Point geometry (NULL without a longitude)."""
    located = _located(schools(spark, tables_dir))
    g = point_geometry("lon", "lat")
    geometry = F.when(g.isNotNull(), F.struct(g["type"].alias("type"), g["coordinates"].alias("coordinates")))
    return located.select("seq", "cod", geometry.alias("geometry"))


def _properties():
    return map_properties("cod", "ct", "end", "nome", "tipo", "tipo_cd")


def pack_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located school, the code, contact list and attributes a feature carries."""
    located = _located(schools_with_contacts(spark, tables_dir))
    return located.select("seq", _properties().alias("properties"))


def feature_json():
    """A school's GeoJSON feature as JSON text with keys sorted at every depth."""
    return point_feature(point_geometry("lon", "lat"), _properties())


def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located school, its GeoJSON Point feature as JSON text."""
    located = _located(schools_with_contacts(spark, tables_dir))
    return located.select("seq", "cod", feature_json().alias("feature"))


def encode_sorted_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located school, its feature as JSON text with sorted keys."""
    located = _located(schools_with_contacts(spark, tables_dir))
    return located.select("seq", feature_json().alias("feature_json"))


def school_maps(spark: SparkSession, joined: DataFrame, n: int = 1) -> DataFrame:
    """``(shard, document)`` GeoJSON maps from directory rows with contact lists.

    A school code repeated anywhere in the directory fails the job.
    """
    return feature_collections(
        spark, joined, "cod", "seq", feature_json(), has_value("lat"), n=n, what="school map"
    )


def school_map_sizes_of(spark: SparkSession, joined: DataFrame, n: int = 1) -> DataFrame:
    """``(shard, entries, bytes)`` of ``school_maps`` over the same rows."""
    return feature_collection_sizes(spark, joined, "cod", "seq", feature_json(), has_value("lat"), n)


def school_map_sizes(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """``(shard, entries, bytes)`` of the school map, without building it."""
    return school_map_sizes_of(spark, schools_with_contacts(spark, tables_dir), n)


def school_map(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The GeoJSON map of located schools in ``n`` shards."""
    return school_maps(spark, schools_with_contacts(spark, tables_dir), n)


def keyed_document(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The directory as ``{"<cod>": {nome, tipo_cd, tipo, lat, lon, end, ct}}``.

    ``ct`` is the contact list's JSON array text, as a string, or null; NaN
    coordinates are written as null. A repeated school code fails the job.
    """
    joined = schools_with_contacts(spark, tables_dir)
    value = F.to_json(
        F.struct(
            F.col("nome").alias("nome"),
            F.col("tipo_cd").alias("tipo_cd"),
            F.col("tipo").alias("tipo"),
            nan_to_null("lat").alias("lat"),
            nan_to_null("lon").alias("lon"),
            F.col("end").alias("end"),
            encode_json_array("ct").alias("ct"),
        ),
        KEEP_NULLS,
    )
    return keyed_documents(spark, joined, "cod", value, n=n, what="school directory")

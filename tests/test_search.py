"""Name suggestions against a comparison of every prefix with every school."""

from __future__ import annotations

import unicodedata

import pytest
import regex

from snapweave.plans import search
from tests.tables import write_tables


def suggestions(directory: list[tuple], waitlist: list[tuple]) -> set[tuple]:
    """Each of ``directory``: position, code, name, latitude; of ``waitlist``: code, grade, children."""
    first, words = {}, {}
    for _, cod, name, lat in sorted(directory, key=lambda r: r[0]):
        first.setdefault(cod, (name, lat))
    mapped = {cod: name for cod, (name, lat) in first.items() if lat is not None and lat == lat}
    for cod, name in mapped.items():
        plain = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", (name or "").lower()))
        words[cod] = regex.findall(r"[\p{L}\p{N}]+", plain)
    waiting = dict.fromkeys(mapped, 0)
    for cod, grade, n in waitlist:
        if cod in mapped and grade is not None:
            waiting[cod] += n or 0
    found = set()
    for prefix in {w[:i] for ws in words.values() for w in ws for i in range(1, len(w) + 1)}:
        having = [cod for cod, ws in words.items() if any(w.startswith(prefix) for w in ws)]
        best = sorted(having, key=lambda cod: (-waiting[cod], cod))[:10]
        found |= {(prefix, i, cod, mapped[cod], waiting[cod]) for i, cod in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_equals_a_comparison_of_all_schools(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    columns = ["seq", "cd_unidade_educacao", "nm_exibicao_unidade_educacao", "cd_latitude"]
    directory = [tuple(r) for r in spark.read.parquet(f"{tables}/school_units.parquet").select(*columns).collect()]
    waitlist = [tuple(r) for r in spark.read.parquet(f"{tables}/waitlist.parquet").select("cd_unidade_educacao", "cd_serie_ensino", "count").collect()]
    rows = [tuple(r) for r in search.school_search(spark, tables).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == suggestions(directory, waitlist)


def test_accents_marks_and_repeated_words(spark, scratch):
    # Made-up names: composed and decomposed accents, punctuation, a word twice, a word that begins another, none at all.
    names = ["Ação", "AÇÃO", " ac-acao, Ação ", "½ 3º", None, "--", "Zoé"]
    directory = [(i, i + 1, name, 1.0) for i, name in enumerate(names)] + [(50, 7, "Later row", 1.0), (51, 60, "Ac", None), (52, 61, "Ac", float("nan"))]
    waitlist = [(1, 4, 2), (2, 4, 2), (3, None, 9), (3, 1, None), (7, 1, 1)]
    tables = write_tables(spark, scratch, {
        "school_units": [(seq, cod, name, None, None, lat, None, None) for seq, cod, name, lat in directory],
        "waitlist": [(*row, None) for row in waitlist]})
    rows = {tuple(r) for r in search.school_search(spark, tables).collect()}
    assert rows == suggestions(directory, waitlist)
    assert {r[:3] for r in rows if r[0] == "ac"} == {("ac", 1, 1), ("ac", 2, 2), ("ac", 3, 3)}

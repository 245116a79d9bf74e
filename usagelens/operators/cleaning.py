"""The usage table made fit for analysis: one row for each entity of a file,
with clean names, summed figures and no nulls where an empty map will do."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import fold_name, normalize_move_key, tidy_name
from usagelens.operators.facets import facet_long_view
from usagelens.schema import FACETS, USAGE_COLUMNS, WEIGHT_MAP
from usagelens.sources.storage import ensure_checkpoint_dir

BROADCAST_NAMES = 1_000_000
BROADCAST_MARKS = 2_000_000
_KEY = ("source_file", "period", "entity")
_FIGURES = ("raw_count", "usage_reported", "usage_ratio")


def _shared(marks: DataFrame) -> DataFrame:
    """The values of ``mark`` that several rows have."""
    return marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")


def _set_apart(rows: DataFrame, mark: Column, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(others, marked): rows whose ``mark`` is not, or is, among ``marks``.

    A mark is one number for each row, so up to BROADCAST_MARKS of them are sent
    to the wide rows, which stay where they are read.
    """
    marks = ensure_checkpoint_dir(marks.distinct()).checkpoint()
    if marks.limit(BROADCAST_MARKS + 1).count() <= BROADCAST_MARKS:
        marks = F.broadcast(marks)
    rows = rows.withColumn("mark", mark)
    return tuple(rows.join(marks, "mark", how).drop("mark") for how in ("left_anti", "left_semi"))


def without_repeats(usage: DataFrame) -> DataFrame:
    """Each of the rows that are equal in all columns once, maps compared by their entries.

    Only rows of an entity that a file has more than once are brought together.
    They are compared by two hashes of their values; copies are dropped before
    the shuffle where a task holds several.
    """
    mark = F.xxhash64("source_file", "entity")
    others, several = _set_apart(usage, mark, _shared(usage.select(mark.alias("mark"))))
    values = [F.array_sort(F.map_entries(c)) if c in FACETS else F.col(c) for c in USAGE_COLUMNS]
    hashes = F.xxhash64(*values).alias("h"), F.xxhash64(F.lit(1), *reversed(values)).alias("g")
    row = F.any_value(F.struct(*USAGE_COLUMNS)).alias("row")
    once = several.groupBy("source_file", "entity", *hashes).agg(row).select("row.*").checkpoint()
    return others.select(*USAGE_COLUMNS).unionByName(once)


def clean_names(rows: DataFrame) -> DataFrame:
    """(name, clean): what each entity and teammate name of ``rows`` becomes.

    A tidy name is in Unicode's composed form without outer white space. Names
    that are equal after tidying and full case folding are one entity, called by
    the tidy form with the most rows, ties by the least name; teammates that are
    no entity get their tidy form.
    """
    used = rows.groupBy(F.col("entity").alias("name")).agg(F.count("*").alias("n"))
    listed = rows.select(F.explode(F.map_keys("teammates")).alias("name")).distinct()
    names = listed.join(used, "name", "full").select("name", tidy_name("name").alias("tidy"), fold_name("name").alias("folded"), "n")
    ensure_checkpoint_dir(names)
    names = names.checkpoint()
    forms = names.where("n IS NOT NULL").groupBy("folded", "tidy").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("folded").orderBy(F.col("n").desc(), "tidy")
    chosen = forms.withColumn("place", F.row_number().over(first)).where("place = 1").select("folded", F.col("tidy").alias("entity"))
    return names.join(chosen, "folded", "left").select("name", F.coalesce("entity", "tidy").alias("clean")).checkpoint()


def _renamed(rows: DataFrame, names: DataFrame, column: str, few: bool) -> DataFrame:
    names = names.select(F.col("name").alias(column), "clean")
    return rows.join(F.broadcast(names) if few else names, column, "left")


def _clean_entries(facet: str) -> Column:
    """A map's entries, with move keys normalised."""
    entries = F.map_entries(facet)
    if facet != "moves":
        return entries
    return F.transform(entries, lambda e: F.struct(normalize_move_key(e["key"]).alias("key"), e["value"].alias("value")))


def _has_equal_keys() -> Column:
    """True for a row with a map in which two entries have the same clean key."""
    keys = [_clean_entries(facet)["key"] for facet in FACETS]
    return reduce(or_, (F.coalesce(F.size(F.array_distinct(k)) < F.size(k), F.lit(False)) for k in keys))


def _summed_rows(named: DataFrame, names: DataFrame, few: bool) -> DataFrame:
    """Rows of each (source_file, period, entity) summed into one.

    Map entries are summed as rows of their own, so no task gathers the rows of a group.
    """
    figures = named.groupBy(*_KEY).agg(*(F.sum(c).alias(c) for c in _FIGURES))
    others = tuple(facet for facet in FACETS if facet != "teammates")
    plain = facet_long_view(named, others)
    plain = plain.withColumn("key", F.when(F.col("facet") == "moves", normalize_move_key("key")).otherwise(F.col("key")))
    partners = _renamed(facet_long_view(named, ("teammates",)), names, "key", few).withColumn("key", F.col("clean")).drop("clean")
    weights = plain.unionByName(partners).groupBy(*_KEY, "facet", "key").agg(F.sum("weight").alias("weight"))

    def of(facet: str) -> Column:
        found = F.collect_list(F.when(F.col("facet") == facet, F.struct("key", "weight")))
        return F.map_from_entries(F.array_sort(found)).alias(facet)

    maps = weights.groupBy(*_KEY).agg(*map(of, FACETS))
    return figures.join(maps, list(_KEY), "left").select(*USAGE_COLUMNS)


def merged_rows(rows: DataFrame) -> DataFrame:
    """One row per (source_file, period, entity) with clean names and summed figures and maps.

    Only rows with something to sum are taken apart and brought together: those
    that share their key, list a teammate by another name than its clean one, or
    have two entries of one clean key. The others are cleaned where they are.
    Up to BROADCAST_NAMES names are sent to every executor.
    """
    names = clean_names(rows)
    few = names.limit(BROADCAST_NAMES + 1).count() <= BROADCAST_NAMES
    named = _renamed(rows, names, "entity", few).withColumn("entity", F.col("clean")).drop("clean")
    mark = F.xxhash64(*_KEY)
    listed = named.select(mark.alias("mark"), F.explode(F.map_keys("teammates")).alias("key"))
    renamed = _renamed(listed, names.where("name <> clean"), "key", few).where("clean IS NOT NULL").select("mark")
    uneven = named.where(_has_equal_keys()).select(mark.alias("mark"))
    marks = _shared(named.select(mark.alias("mark"))).unionByName(renamed).unionByName(uneven)
    others, several = _set_apart(named, mark, marks)
    cleaned = others.withColumns({facet: F.map_from_entries(F.array_sort(_clean_entries(facet))) for facet in FACETS})
    nothing = F.create_map().cast(WEIGHT_MAP)
    whole = cleaned.select(*USAGE_COLUMNS).unionByName(_summed_rows(several, names, few))
    return whole.withColumns({facet: F.coalesce(facet, nothing) for facet in FACETS})

"""The star schema: eleven dimensions and the title fact from one snapshot."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.keys import asc, assign_keys, ordered_prefix
from marquee.operators.lookups import joined_by_sorting
from marquee.plans import dimensions as D
from marquee.plans.fact import build_dimensions, fact_title
from marquee.plans.sources import Sources
from marquee.session import materialize
from marquee.sources.tables import table_path
from marquee.sources.catalog import ensure_database, publish_tables, scan_table

STAR_TABLES = ["dim_type", "dim_platform", "dim_genre", "dim_release", "dim_language", "dim_country",
               "dim_company", "dim_award", "dim_actor", "dim_director", "dim_writer", "fact_title"]
# Which dimension each fact foreign key points at.
KEY_DIMENSIONS = {
    "writer_key": ("dim_writer", "writer_key"), "director_key": ("dim_director", "director_key"),
    "actor1_key": ("dim_actor", "actor_key"), "actor2_key": ("dim_actor", "actor_key"),
    "actor3_key": ("dim_actor", "actor_key"), "type_key": ("dim_type", "type_key"),
    "country_key": ("dim_country", "country_key"), "platform_key": ("dim_platform", "platform_key"),
    "award_key": ("dim_award", "award_key"), "language_key": ("dim_language", "language_key"),
    "genre1_key": ("dim_genre", "genre_key"), "genre2_key": ("dim_genre", "genre_key"),
    "genre3_key": ("dim_genre", "genre_key"), "release_key": ("dim_release", "release_key"),
    "company_key": ("dim_company", "company_key"),
}


# Source tables the star is built from.
STAR_SOURCES = ("titles", "ratings", "catalog_entries", "people", "currency_rates", "award_ranking")
# Stars shared within a session, by source folder: (fingerprint, star).
_SHARED: dict[tuple[str, str], tuple[tuple, "Star"]] = {}


def source_fingerprint(spark: SparkSession, folder: str, tables=STAR_SOURCES) -> tuple:
    """(path, length, modification time) of every file of the star's sources.

    Read through the ``binaryFile`` source with only its metadata columns,
    so no file content is read.
    """
    paths = [table_path(folder, t) for t in tables]
    meta = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", "modificationTime"))
    return tuple(sorted(tuple(r) for r in meta.collect()))


class Star:
    """Dimensions and fact computed from a ``Sources`` snapshot (lazily)."""

    def __init__(self, sources: Sources, persist_fact: bool = False):
        self.sources = sources
        self.spark: SparkSession = sources.spark
        self.persist_fact = persist_fact

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(Sources(spark, folder))

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "Star":
        """The session's star for ``folder``, rebuilt when a source file changed.

        Reports over the same sources reuse its persisted dimensions and fact,
        much like a cached table; the file fingerprint keeps them from
        reading a stale snapshot.
        """
        key = (spark.sparkContext.applicationId, folder)
        fp = source_fingerprint(spark, folder)
        hit = _SHARED.get(key)
        if hit is not None and hit[0] == fp:
            return hit[1]
        if hit is not None:
            hit[1].release()
        star = cls(Sources(spark, folder), persist_fact=True)
        _SHARED[key] = (fp, star)
        return star

    def release(self) -> None:
        """Forget this star (its checkpointed data is no longer referenced)."""
        self.__dict__.pop("fact", None)
        self.__dict__.pop("dims", None)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return build_dimensions(self.spark, self.sources.titles, self.sources.people)

    @cached_property
    def fact(self) -> DataFrame:
        s = self.sources
        fact = fact_title(s.titles, s.ratings, s.catalog_entries, s.currency_rates, s.award_ranking, self.dims)
        return materialize(fact) if self.persist_fact else fact

    def table(self, name: str) -> DataFrame:
        return self.fact if name == "fact_title" else self.dims[name]


def build_star_schema(spark: SparkSession, star: "Star", database: str = "film_warehouse") -> DataFrame:
    """Write all twelve warehouse tables from one snapshot of the sources.

    The dimensions and the fact come from the same ``Star`` (so every fact
    key was looked up in exactly the dimension rows written). The fact is
    computed and validated before any table is replaced: a dangling key or a
    repeated title fails the load and leaves the old tables as they are.
    Readers get all twelve new tables at once.
    Returns (table_name, row_count) as stored.
    """
    fact = star.fact if star.persist_fact else materialize(star.fact)
    check_fact(fact, star.dims)
    ensure_database(spark, database)
    publish_tables(spark, {**star.dims, "fact_title": fact}, database)
    return reduce(DataFrame.unionByName, [
        scan_table(spark, name, database).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in STAR_TABLES])


def check_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Raise an error if a key of ``fact`` doesn't resolve or a title repeats."""
    if not integrity_problems(fact, dims).isEmpty():
        raise ValueError("fact_title has keys that do not resolve or repeated titles")


def new_members(stored: dict[str, DataFrame], titles: DataFrame, people: DataFrame) -> dict[str, DataFrame]:
    """By dimension, the members that ``titles`` and ``people`` add to the stored ones.

    Their keys follow the highest stored key without gaps, in the order in
    which a first load would number them.
    """
    labels = {name: (key, value) for name, (value, key, _) in D.TITLE_DIMENSIONS.items()}
    persons = {f"dim_{role}": (f"{role}_key", "nconst") for role in D.ROLES}
    found = {}
    for columns, rows in ((labels, D.title_dimension_members(titles)),
                          (persons, D.person_role_rows(people).select(F.concat(F.lit("dim_"), "role").alias("dim"),
                                                                      F.col("nconst").alias("value"), *D.PERSON_COLUMNS))):
        known = None
        for name, (key, value) in columns.items():
            part = stored[name].select(F.lit(name).alias("dim"), F.col(value).alias("value"), F.col(key).alias("last"))
            known = part if known is None else known.unionByName(part)
        last = {row.dim: row.last for row in known.groupBy("dim").agg(F.max("last").alias("last")).collect()}
        fresh = rows.join(joined_by_sorting(known), ["dim", "value"], "left_anti")
        highest = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("dim")]
        numbered = ordered_prefix(fresh, [asc("value")], "position", partition_by=["dim"])
        numbered = materialize(numbered.withColumn("key", (highest + F.col("position")).cast("int")))
        for name, (key, value) in columns.items():
            own = numbered.where(F.col("dim") == name)
            own = own.select(F.col("key").alias(key), *(D.PERSON_COLUMNS if value == "nconst" else [F.col("value").alias(value)]))
            found[name] = own.select(*stored[name].columns)
    return found


def extend_star_schema(spark: SparkSession, titles: DataFrame, people: DataFrame, sources: Sources,
                       database: str = "film_warehouse") -> DataFrame:
    """Bring the stored star up to date with grown ``titles`` and ``people``; return its fact.

    Both hold the earlier rows too. Titles and dimension members keep their
    keys and new ones follow; measures and foreign keys of all titles are
    computed anew, so a title gets the key of a person who has become known.
    Nothing is written if a key wouldn't resolve or a title repeats. Readers
    get the grown dimensions and the fact that refers to them at once.
    """
    stored = {name: scan_table(spark, name, database) for name in STAR_TABLES}
    added = new_members(stored, titles, people)
    dims = {name: stored[name].unionByName(added[name]) if name in added else stored[name] for name in STAR_TABLES[:-1]}
    given = stored["fact_title"].select("tconst", "title_key")
    last = given.agg(F.max("title_key")).first()[0] or 0
    fresh = titles.select("tconst").join(joined_by_sorting(given), "tconst", "left_anti")
    keys = given.unionByName(assign_keys(fresh, [asc("tconst")], "title_key", start=last + 1))
    fact = materialize(fact_title(titles, sources.ratings, sources.catalog_entries, sources.currency_rates,
                                  sources.award_ranking, dims, keys))
    check_fact(fact, dims)
    publish_tables(spark, {name: dims[name] for name in added} | {"fact_title": fact}, database)
    return scan_table(spark, "fact_title", database)


def integrity_problems(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that do not resolve, and repeated titles or title keys.

    Columns: tconst, column_name, key_value INT, problem ('dangling' or
    'duplicate'). The distinct (column, key) pairs of all foreign keys are
    checked with one anti-join against the dimensions' keys, so a key that
    most titles share is joined once; only broken keys go back to the titles.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("key_value"))
                      for c in KEY_DIMENSIONS])
    refs = (fact.select("tconst", F.explode(pairs).alias("p"))
            .select("tconst", "p.column_name", "p.key_value").where(F.col("key_value").isNotNull()))
    valid = None
    for col, (dim_name, key_col) in KEY_DIMENSIONS.items():
        v = dims[dim_name].select(F.lit(col).alias("column_name"), F.col(key_col).cast("int").alias("key_value"))
        valid = v if valid is None else valid.unionByName(v)
    broken = refs.select("column_name", "key_value").distinct().join(joined_by_sorting(valid), ["column_name", "key_value"], "left_anti")
    dangling = (refs.join(broken, ["column_name", "key_value"])
                .withColumn("problem", F.lit("dangling")))
    dup_t = (fact.groupBy("tconst").count().where(F.col("count") > 1)
             .select("tconst", F.lit("tconst").alias("column_name"), F.lit(None).cast("int").alias("key_value"),
                     F.lit("duplicate").alias("problem")))
    dup_k = (fact.groupBy("title_key").agg(F.count(F.lit(1)).alias("n"), F.min("tconst").alias("tconst"))
             .where(F.col("n") > 1)
             .select(F.lit(None).cast("string").alias("tconst"), F.lit("title_key").alias("column_name"),
                     F.lit(None).cast("int").alias("key_value"), F.lit("duplicate").alias("problem")))
    return dangling.select("tconst", "column_name", "key_value", "problem").unionByName(dup_t).unionByName(dup_k)

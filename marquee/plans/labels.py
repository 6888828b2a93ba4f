"""Label cleaning jobs over titles: missing spellings, folding, casing,
translation and canonical company spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import fold_text, proper_case
from marquee.operators.awards import canonical_spelling
from marquee.operators.keys import asc, assign_keys
from marquee.operators.lookups import split_hot_join
from marquee.operators.similar import near_texts
from marquee.plans.dimensions import SEVERAL_LANGUAGES, UNKNOWN, company_label, country_label, language_class
from marquee.session import materialize

# Label used for a blank label, by kind, when translating.
BLANK_TRANSLATION = {"language": "Unknown", "country": "Desconocido"}


def normalized_title_labels(titles: DataFrame) -> DataFrame:
    """Per title: country, language and company labels with every missing
    spelling mapped to 'Desconocido', and the language class."""
    lang = country_label("languages")
    return titles.select("tconst", country_label().alias("country_label"), lang.alias("language_label"),
                         language_class().alias("language_class"), company_label().alias("company_label"))


def distinct_labels(titles: DataFrame) -> DataFrame:
    """(kind, label): distinct country and language labels."""
    n = normalized_title_labels(titles)
    kinds = F.array(F.struct(F.lit("country").alias("kind"), F.col("country_label").alias("label")),
                    F.struct(F.lit("language").alias("kind"), F.col("language_label").alias("label")))
    return n.select(F.explode(kinds).alias("k")).select("k.kind", "k.label").distinct()


def fold_text_labels(titles: DataFrame) -> DataFrame:
    """Distinct labels folded to lower case without accents (Python runs once
    per distinct label, in Arrow batches)."""
    return distinct_labels(titles).select("kind", "label", fold_text(F.col("label")).alias("folded"))


def proper_case_labels(titles: DataFrame) -> DataFrame:
    return distinct_labels(titles).select("kind", "label", proper_case(F.col("label")).alias("proper"))


def translate_labels(titles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct labels put into English with a dictionary of exact labels.

    When a label has several entries the least translation wins; unlisted
    labels pass through; a blank label gets the kind's unknown word.
    """
    d = dictionary.groupBy(F.col("label").alias("__l")).agg(F.min("translation").alias("__t"))
    labels = distinct_labels(titles)
    joined = labels.join(d, labels["label"] == d["__l"], "left")
    blank = F.trim(F.col("label")) == ""
    unknown = F.when(F.col("kind") == "language", F.lit(BLANK_TRANSLATION["language"])) \
        .otherwise(F.lit(BLANK_TRANSLATION["country"]))
    return joined.select("kind", "label", F.when(blank, unknown).otherwise(
        F.coalesce(F.col("__t"), F.col("label"))).alias("translation"))


def canonical_company_spellings(titles: DataFrame) -> DataFrame:
    members = normalized_title_labels(titles).select(F.col("company_label").alias("company")).distinct()
    return canonical_spelling(members, "company")


def approx_heavy_companies(titles: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of titles, with counts.

    Counts are exact per-company partial aggregates (so the estimate error
    is zero; a hot company is reduced on the map side), and the share
    threshold compares them with the total row count, a scalar subquery
    that Spark evaluates once.
    """
    labels = normalized_title_labels(titles).select("company_label")
    counts = labels.groupBy(F.col("company_label").alias("company")).agg(F.count(F.lit(1)).alias("n"))
    total = labels.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        "company", F.col("n").cast("double").alias("titles_estimate"),
        (F.col("n") / total).cast("double").alias("share"))


def merged_companies(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The company dimension with spellings merged, and each title's company and key.

    Spellings that share a match key become the shortest of them; everything
    that reads 'desconocido' is the reserved member with key 1.
    """
    spellings = canonical_company_spellings(titles)
    company = F.when(F.col("match_key") == UNKNOWN.lower(), F.lit(UNKNOWN)).otherwise(F.col("canonical"))
    spellings = materialize(spellings.select(F.col("company").alias("company_label"), company.alias("company")))
    members = spellings.select("company").distinct().where(F.col("company") != UNKNOWN)
    reserved = titles.sparkSession.createDataFrame([(1, UNKNOWN)], "company_key int, company string")
    numbered = assign_keys(members, [asc("company")], "company_key", start=2)
    dim = materialize(reserved.unionByName(numbered.select(F.col("company_key").cast("int"), "company")))
    keyed = materialize(spellings.join(dim, "company").withColumnRenamed("company_label", "spelling"))
    labels = normalized_title_labels(titles).select("tconst", "company_label")
    return dim, split_hot_join(labels, keyed, ["company_label"], ["spelling"], "inner").select("tconst", "company", "company_key")


# How long the longer of two company keys must be for one or two edits to count as a typing error.
TYPING_ERRORS = {1: 5, 2: 10}


def misspelt_companies(titles: DataFrame, min_length: dict[int, int] = TYPING_ERRORS) -> DataFrame:
    """Pairs of companies whose match keys differ by a typing error, with the titles of each.

    ``company`` is the one with the lesser match key. Spellings that share a
    match key are one company already and no pair.
    """
    counts = normalized_title_labels(titles).groupBy(F.col("company_label").alias("company")).agg(F.count("*").alias("n"))
    spellings = canonical_company_spellings(titles).where(~F.col("match_key").isin("", UNKNOWN.lower()))
    companies = materialize(spellings.join(counts, "company").groupBy("match_key").agg(F.first("canonical").alias("name"), F.sum("n").alias("titles")))
    pairs = near_texts(companies, "match_key", min_length)
    for side, name, n in (("left", "company", "company_titles"), ("right", "other", "other_titles")):
        pairs = pairs.join(companies.select(F.col("match_key").alias(side), F.col("name").alias(name), F.col("titles").alias(n)), side)
    return pairs.select("company", "other", "distance", "company_titles", "other_titles")


def english_labels(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(label, english) for distinct ``labels``, compared in lower case and without accents.

    The words for unknown and several come first, then a label's translation,
    then a translation that the label already is; of several the least. Others stay.
    """
    entries = F.array(F.struct(F.lit(0).alias("rank"), F.col("label")), F.struct(F.lit(1).alias("rank"), F.col("translation").alias("label")))
    known = dictionary.select("translation", F.inline(entries)).select("rank", "translation", fold_text("label").alias("folded"))
    fixed = labels.sparkSession.createDataFrame([(-1, word, word.lower()) for word in (UNKNOWN, SEVERAL_LANGUAGES)], known.schema)
    best = known.unionByName(fixed).groupBy("folded").agg(F.min(F.struct("rank", "translation"))["translation"].alias("translation"))
    return labels.withColumn("folded", fold_text("label")).join(best, "folded", "left").select("label", F.coalesce("translation", "label").alias("english"))


def english_dimensions(titles: DataFrame, dictionary: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The country and language dimensions in English, and each title's labels and keys in them."""
    spark = titles.sparkSession
    labels = normalized_title_labels(titles).select("tconst", "country_label", "language_class")
    both = F.array(*[F.col(c) for c in ("country_label", "language_class")])
    english = materialize(english_labels(labels.select(F.explode(both).alias("label")).distinct(), dictionary))
    dims, keyed = {}, labels
    for kind, column, reserved in (("country", "country_label", [UNKNOWN]), ("language", "language_class", [SEVERAL_LANGUAGES, UNKNOWN])):
        own = labels.select(F.col(column).alias("label")).distinct().join(english, "label")
        members = own.select(F.col("english").alias(kind)).distinct().where(~F.col(kind).isin(reserved))
        first = spark.createDataFrame(list(enumerate(reserved, 1)), f"{kind}_key int, {kind} string")
        dims[f"dim_{kind}"] = dim = materialize(first.unionByName(assign_keys(members, [asc(kind)], f"{kind}_key", start=len(reserved) + 1).select(f"{kind}_key", kind)))
        matched = materialize(own.withColumnRenamed("english", kind).join(dim, kind).withColumnRenamed("label", f"{kind}_written"))
        keyed = split_hot_join(keyed, matched, [column], [f"{kind}_written"], "inner").drop(f"{kind}_written")
    return dims, keyed.select("tconst", "country", "country_key", "language", "language_key")

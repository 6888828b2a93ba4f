"""The source tables of one warehouse build, read once."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import read_table

SOURCE_TABLES = ("title_basics", "titles", "ratings", "name_basics", "people", "catalog_entries",
                 "web_pages", "listing_pages", "catalog_lists", "currency_rates", "award_ranking",
                 "label_translations", "label_phrases")


@dataclass
class Sources:
    """Lazily read source tables from one folder, each read at most once."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

"""The curated nationality -> region lookup.

Matching is exact (case, blanks and accents matter), so the spellings below
are the title-cased forms that conformed nationalities take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Region of each driver or constructor nationality, 45 entries.
NATIONALITY_REGIONS: dict[str, tuple[str, ...]] = {
    "Africa": ("Rhodesian", "South African"),
    "Asia": ("Chinese", "Hong Kong", "Indian", "Indonesian", "Japanese", "Malaysian", "Thai"),
    "Europe": (
        "American-italian", "Argentine-italian", "Austrian", "Belgian", "Belgium",
        "British", "Czech", "Danish", "Dutch", "East German", "Finnish", "French",
        "German", "Hungarian", "Irish", "Italian", "Liechtensteiner", "Monegasque",
        "Polish", "Portuguese", "Russian", "Spanish", "Swedish", "Swiss",
    ),
    "North America": ("American", "Canadian", "Mexican"),
    "Oceania": ("Australian", "New Zealand", "New Zealander"),
    "South America": ("Argentine", "Brazilian", "Chilean", "Colombian", "Uruguayan", "Venezuelan"),
}

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("nationality", T.StringType()), T.StructField("region", T.StringType())]
)


def nationality_region(spark: SparkSession) -> DataFrame:
    """The lookup as a two-column DataFrame (nationality, region).

    It has a fixed, small size, so joins against it are broadcast.
    """
    rows = [(n, region) for region, names in NATIONALITY_REGIONS.items() for n in names]
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)

"""Default country reference data, built from the Java runtime's ISO 3166 country list."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casechatter.sources.dataset import SCHEMAS

# Country codes for names in the published reports that match no standard name. XZ is international waters.
REPORT_NAME_OVERRIDES = {
    "Mainland China": "CN",
    "Macau": "MO",
    "South Korea": "KR",
    "Ivory Coast": "CI",
    "North Ireland": "GB",
    "Republic of Ireland": "IE",
    "St. Martin": "MF",
    "Iran (Islamic Republic of)": "IR",
    "Taipei and environs": "TW",
    "occupied Palestinian territory": "PS",
    "Channel Islands": "GBR",
    "Korea, South": "KR",
    "Cruise Ship": "XZ",
    "Taiwan*": "TW",
    "Congo (Kinshasa)": "CD",
    "Congo (Brazzaville)": "CG",
    "Gambia, The": "GM",
    "Bahamas, The": "BS",
    "Cape Verde": "CV",
    "East Timor": "TL",
    "Laos": "LA",
    "Diamond Princess": "XZ",
    "West Bank and Gaza": "PS",
    "Burma": "MM",
    "MS Zaandam": "XZ",
    "Others": "XZ",
}


def build_standard_countries(spark: SparkSession) -> DataFrame:
    """Build the ``countries`` table with English country names."""
    locale_class = spark._jvm.java.util.Locale
    rows = []
    for code in locale_class.getISOCountries():
        country_locale = locale_class.forLanguageTag(f"en-{code}")
        name = country_locale.getDisplayCountry(locale_class.ENGLISH)
        rows.append(
            {
                "alpha_2": code,
                "alpha_3": country_locale.getISO3Country(),
                "country_name": name,
                "official_name": name,
                "common_name": _expand_abbreviations(name),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS["countries"])


def build_standard_overrides(spark: SparkSession) -> DataFrame:
    """Build the ``country_overrides`` table to use with ``build_standard_countries``."""
    table = pa.table(
        {
            "report_name": list(REPORT_NAME_OVERRIDES),
            "country_code": list(REPORT_NAME_OVERRIDES.values()),
        }
    )
    return spark.createDataFrame(table, SCHEMAS["country_overrides"])


def _expand_abbreviations(name: str) -> str:
    """A name the way reports write it: 'St. Kitts & Nevis' becomes 'Saint Kitts and Nevis'."""
    base_name = re.sub(r" \(.*?\)| SAR China", "", name)
    return base_name.replace("St. ", "Saint ").replace("&", "and").replace("’", "'")

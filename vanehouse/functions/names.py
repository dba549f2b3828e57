"""Helpers for diagnosing city name mismatches between the configuration and the warehouse."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import decode, encode, lower, pandas_udf, trim


def double_encoded(name: Column) -> Column:
    """Decode the UTF-8 bytes of ``name`` as Latin-1 (mojibake): U+00E9 becomes U+00C3 U+00A9."""
    return decode(encode(name, "UTF-8"), "ISO-8859-1")


def normalize_name(name: Column) -> Column:
    """Trim, NFC-normalise and lowercase ``name``, preserving accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC")

    return lower(normalize_nfc(trim(name)))

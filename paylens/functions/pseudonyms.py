"""Pseudonyms that only the holder of a secret can tie to what they stand for."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def pseudonym(value: str | Column, secret: bytes, kind: str) -> Column:
    """A keyed hash of a text, in hex; null stays null, and equal texts of another kind differ.

    A plain hash could be undone by hashing every possible id. The secret travels
    inside a Python function and not as a literal, which would stand readable in
    the plans that Spark logs.
    """
    @F.pandas_udf(StringType())
    def keyed(text: pd.Series) -> pd.Series:
        start = hashlib.blake2b(key=hashlib.sha512(secret).digest(), person=kind.encode()[:16], digest_size=20)

        def digest(x: str) -> str:
            one = start.copy()
            one.update(x.encode())
            return one.hexdigest()

        return text.map(digest, na_action="ignore")

    return keyed(value)

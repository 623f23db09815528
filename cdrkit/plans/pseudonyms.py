"""Call statements to hand on: phone, SIM and handset numbers replaced by others that can't be traced back without a secret.

The first four digits stay, so carriers can still be told apart. The other digits pass through a Feistel
network: each half in turn is shifted, digit by digit, by a keyed hash of the other half. Every step can be
undone with the secret alone, so different numbers stay different.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.schema import CALL_COLUMNS
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER_COLUMNS = ["user_number", "other_number", "imsi", "imei"]
KEPT_DIGITS, SHORTEST = 4, 7
STEPS = 10
DIGIT = re.compile("[0-9]")


def shifts(secret: bytes, context: str, length: int) -> list[int]:
    """``length`` digits drawn evenly from a keyed hash of ``context``."""
    drawn, block = [], 0
    while len(drawn) < length:
        digest = hashlib.blake2b(f"{block}:{context}".encode(), key=secret).digest()
        # bytes from 250 on would make low digits likelier
        drawn += [byte % 10 for byte in digest if byte < 250]
        block += 1
    return drawn[:length]


def disguise(digits: str, secret: bytes, back: bool = False) -> str:
    """``digits`` with all but the first four replaced; ``back`` restores them. Short numbers stay."""
    if len(digits) < SHORTEST:
        return digits
    head, tail = digits[:KEPT_DIGITS], digits[KEPT_DIGITS:]
    middle = len(tail) // 2
    halves = [tail[:middle], tail[middle:]]
    for step in reversed(range(STEPS)) if back else range(STEPS):
        moved, other = halves[step % 2], halves[1 - step % 2]
        by = shifts(secret, f"{step}:{len(digits)}:{head}:{other}", len(moved))
        halves[step % 2] = "".join(str((int(digit) + (-shift if back else shift)) % 10) for digit, shift in zip(moved, by))
    return head + "".join(halves)


def disguise_number(text: str, secret: bytes) -> str:
    """Disguise the digits of a number however it is spelt: spaces, hyphens and a leading +86 or 0086 stay in place.

    The same number gets the same digits in every spelling.
    """
    prefix = re.match(r"[ -]*(?:\+[ -]*8[ -]*6|0[ -]*0[ -]*8[ -]*6)", text)
    start = prefix.end() if prefix else 0
    new = iter(disguise("".join(DIGIT.findall(text, start)), secret))
    return text[:start] + DIGIT.sub(lambda _: next(new), text[start:])


def secret_key(secret: str) -> bytes:
    if not secret:
        raise ValueError("a secret is needed")
    return hashlib.sha512(secret.encode()).digest()


def pseudonym(number: Column | str, secret: str) -> Column:
    """A number column with its digits disguised, see :func:`disguise_number`; null stays null."""
    key = secret_key(secret)

    @F.pandas_udf("string")
    def replace(numbers: pd.Series) -> pd.Series:
        known = {text: disguise_number(text, key) for text in numbers.dropna().unique()}
        return numbers.map(known).astype(object).where(numbers.notna(), None)

    return replace(number)


def pseudonym_in_text(text: Column | str, secret: str, shortest: int = 11) -> Column:
    """A text column in which every run of at least ``shortest`` digits is disguised as a number of its own."""
    key, run = secret_key(secret), re.compile(f"[0-9]{{{shortest},}}")

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        known = {text: run.sub(lambda found: disguise_number(found[0], key), text) for text in texts.dropna().unique()}
        return texts.map(known).astype(object).where(texts.notna(), None)

    return replace(text)


def pseudonymize_calls(calls: DataFrame, secret: str) -> DataFrame:
    """All rows of ``calls`` with the numbers in them disguised, also those in file names.

    Equal numbers get equal pseudonyms in all columns, spellings and deliveries that share ``secret``, and
    different numbers different ones, so counts, joins and carriers come out as before. Numbers of under
    seven digits, such as service numbers, and texts without digits stay as they are.
    """
    return calls.select(pseudonym_in_text("source_file", secret).alias("source_file"), "sheet", "row_no", "file_time",
                        *[pseudonym(name, secret).alias(name) if name in NUMBER_COLUMNS else F.col(name) for name in CALL_COLUMNS])


def pseudonymize_calls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Disguised call statements. The secret is that of the variable PSEUDONYM_SECRET, or else a new one that nobody learns."""
    return pseudonymize_calls(read_table(spark, folder, "call_records"), os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex())

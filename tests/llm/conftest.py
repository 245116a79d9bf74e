"""Helpers for the tests of the corpus operators."""

from __future__ import annotations

import re
import zlib

import pytest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")

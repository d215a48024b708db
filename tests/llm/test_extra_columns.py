"""Columns that an operator doesn't need change nothing, whatever their names."""

import pytest
from pyspark.sql import functions as F

from deedline.llm.license_scan import scan_licenses
from deedline.llm.line_dedup import dedup_lines
from deedline.llm.mixing import mix_sources
from deedline.llm.near_duplicates import near_duplicate_groups
from deedline.llm.packing import pack_documents
from deedline.llm.quality import score_quality

#: Names that the operators use for values of their own.
NAMES = "key row at line size n n_words words hits found score labels node component bucket class_id digest kept copies taken target slot place piece start length n_lines".split()


@pytest.mark.parametrize("operator", [mix_sources, dedup_lines, near_duplicate_groups, score_quality, pack_documents, scan_licenses])
def test_columns_with_clashing_names_change_nothing(docs, operator):
    plain = docs.select("doc_id", "text", "source")
    extra = plain.select("*", *(F.lit("other").alias(name) for name in NAMES))
    expected, found = operator(plain), operator(extra)
    own = [c for c in expected.columns if c not in ("sequence_id", "offset")]
    assert sorted(map(repr, found.select(own).collect())) == sorted(map(repr, expected.select(own).collect()))

"""Tests for license phrase and notice detection."""

import pytest

from glyphmill.errors import SettingsError
from glyphmill.llm.license_notices import NOTICES
from glyphmill.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.brute_force import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows_equal


def test_phrases_match_brute_force(spark):
    phrase_texts = [
        "MIT-License; mit\nlicense mit",
        "license mit x license",
        "general general public license apache",
    ]
    phrase_texts += ["MİT license, émit license", "Apache License " * 2000]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *phrase_texts]))
    assert_rows_equal(
        scan_licenses(make_documents(spark, texts)).drop("labels", "score"),
        brute_force.find_license_phrases(texts),
    )


def test_every_notice_fully_matches_when_embedded_in_other_text(spark):
    notices = [(label, text) for label, texts in NOTICES.items() for text in texts]
    texts = {
        doc_id: f"some free software here.\n# {text.upper()} more"
        for doc_id, (_, text) in enumerate(notices)
    }
    for row in scan_licenses(make_documents(spark, texts)).collect():
        assert notices[row.doc_id][0] in row.labels.split(",") and row.score == 1


def test_fuzzy_notice_match_requires_exact_mandatory_phrase(spark):
    texts = {
        1: "Permission is hereby granted, free of charge, to any team obtaining a copy of this font and its files",
        2: "Permission is hereby refused, free of charge, to any person obtaining a copy of this software granted",
        3: "I once read the Mozilla Public License",
        4: "Licensed under CC BY-NC 4.0",
    }
    actual = {
        row.doc_id: (row.labels, row.score)
        for row in scan_licenses(make_documents(spark, texts)).collect()
    }
    assert actual[1][0] == "mit" and 0.5 < actual[1][1] < 1
    assert actual[2] == ("", 0)
    assert actual[3][0] == "" and 0 < actual[3][1] < 0.5
    assert actual[4] == ("cc-by-nc", 1)


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    docs = make_documents(
        spark,
        [(1, "mit license")] * 2
        + [(1, "mit x"), (1, "x license"), (None, "mit license")],
    )
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "n_base"),
        [(1, 1), (1, 1), (1, 0), (1, 0), (None, 1)],
    )


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(SettingsError):
        scan_licenses(make_documents(spark, {}), notices={"own": ["no brackets here"]})

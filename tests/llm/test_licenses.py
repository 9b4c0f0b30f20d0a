import random
import re

from pyspark.sql.functions import lit

from linemill.llm import licenses, plans
from linemill.llm.licenses import required_band_count, scan_licenses
from linemill.llm.notices import LICENSE_NOTICES, load_license_templates
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

TEMPLATE_SCHEMA = "license string, text string"


def shingles(text) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def expected_matches(rows, templates):
    """Compute the expected license matches from shingle containment over whole documents.

    This agrees with `scan_licenses` as long as each document's notice is contiguous.
    """
    max_containment = {}
    shingled_templates = [(name, shingles(text)) for name, text in templates if name]
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        for name, template_shingles in shingled_templates:
            if template_shingles and 100 * len(
                doc_shingles & template_shingles
            ) >= 85 * len(template_shingles):
                containment = len(doc_shingles & template_shingles) / len(
                    template_shingles
                )
                max_containment[doc_id, name] = max(
                    containment, max_containment.get((doc_id, name), 0)
                )
    return [(*key, containment) for key, containment in max_containment.items()]


def test_band_count_is_minimum_that_bounds_miss_probability(spark):
    (bands,) = spark.range(1).select(required_band_count(lit(0.2), 2, 1e-4)).first()
    assert (1 - 0.2**2) ** bands <= 1e-4 < (1 - 0.2**2) ** (bands - 1)


def test_matches_edited_notices_at_every_offset_without_broadcast(cluster, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_ENTRIES", 0)
    templates = [
        (f"made-up-{size}", generate_text(f"terms {size}", size))
        for size in (3, 22, 34, 70)
    ]
    rng, rows = random.Random(1), []
    for doc_id in range(70):
        words = templates[doc_id % 4][1].split()
        for _ in range(doc_id % 5):
            words[rng.randrange(len(words))] = "changed"
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id)} {' '.join(words)} {generate_text(-doc_id, 9)}",
            )
        )
    templates += [
        templates[1],
        (None, templates[1][1]),
        ("null", None),
        ("short", "changed"),
    ]
    matches_df = scan_licenses(
        documents(cluster, rows), documents(cluster, templates, TEMPLATE_SCHEMA)
    )
    expected = expected_matches(rows, templates)
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)
    assert (
        min(containment for *_, containment in expected) == 0.85 and len(expected) < 50
    )


def test_handles_edge_cases_license_versions_and_ties(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{LONG_TEXT}\n# ALL RIGHTS\n# RESERVED."),
        (2, LICENSE_NOTICES["GPL-3.0"][1]),
        (3, f"Apache License, Version {generate_text(3, 50)} License, Version 2.0"),
        *[(None, "under the MIT License or CC BY 4.0")] * 2,
    ]
    matches_df = scan_licenses(documents(spark, rows), load_license_templates(spark))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    expected = [
        (1, "LicenseRef-All-Rights-Reserved", 1.0, 1, True),
        (2, "GPL-3.0", 1.0, 20, True),
        (2, "GPL-2.0", 0.85, 17, False),
        (None, "CC-BY-4.0", 1.0, 2, True),
        (None, "MIT", 1.0, 2, False),
    ]
    assert_same_rows(matches_df, expected)


def test_each_gnu_grant_is_reported_under_its_own_license(spark):
    grants = {
        "AGPL-3.0": ("Affero General", "3"),
        "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"),
        "GPL-2.0": ("General", "2"),
        "GPL-3.0": ("General", "3"),
    }
    texts = [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {kind} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License, or (at your option) any later version."
        for kind, version in grants.values()
    ]
    matches = scan_licenses(
        documents(spark, list(enumerate(texts))), load_license_templates(spark)
    ).collect()
    best_matches = {
        (row.doc_id, row.license, row.containment) for row in matches if row.is_best
    }
    assert best_matches == {(doc_id, name, 1.0) for doc_id, name in enumerate(grants)}
    assert {row.license for row in matches if not row.is_best} <= {"GPL-2.0", "GPL-3.0"}


def test_handles_empty_documents_or_templates(spark):
    assert (
        scan_licenses(documents(spark, []), load_license_templates(spark)).collect()
        == []
    )
    empty_templates_df = documents(spark, [], TEMPLATE_SCHEMA)
    assert (
        scan_licenses(documents(spark, [(1, "a b c")]), empty_templates_df).collect()
        == []
    )


def test_plan_matches_brute_force(spark, data_root):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(data_root / "sf0.01", "documents")
    ]
    expected = expected_matches(
        rows, [(n, t) for n, texts in LICENSE_NOTICES.items() for t in texts]
    )
    matches_df = plans.license_matches(spark, data_root / "sf0.01")
    assert expected
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)

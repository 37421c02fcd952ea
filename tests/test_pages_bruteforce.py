"""Publishing and spelling jobs: small inputs with results worked out by hand, and laws over the sample tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from kestrel.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


# Pages made up for the test.
OLD = "top\n<!-- BEGIN GENERATED: receiver-table -->old<!-- END GENERATED: receiver-table -->\nend"
PAGES = [(1, "2024", "receiver.md", OLD), (2, "2024", "exporter.md", "no markers"), (3, "other", "receiver.md", OLD)]


def test_spelling_updates_follow_known_words(spark, root):
    words = {(r.docs_root, r.path): set(r.words) for r in jobs.known_words(spark, root).collect()}
    for row in jobs.update_spelling_ignores(spark, root).collect():
        found = words.pop((row.docs_root, row.path))
        assert row.words_added == (0 if row.missing else len(found))
        if row.updated:
            line = next(x for x in row.content.split("\n") if "cSpell:ignore:" in x).partition("cSpell:ignore:")[2].split()
            assert found <= set(line) and line == sorted(line, key=lambda w: (w.lower(), w))
    assert not words


def test_spelling_summary(spark, root):
    updates = jobs.update_spelling_ignores(spark, root).collect()
    known = {(r.docs_root, r.path): set(r.words) for r in jobs.known_words(spark, root).collect()}
    added = {(u.docs_root, u.path) for u in updates if u.updated}
    expected = {}
    for f in jobs.read_spell_report(spark, root).collect():
        row = expected.setdefault(f.docs_root, {"left": 0, "pages": set()})
        if not ((f.docs_root, f.path) in added and f.word in known[(f.docs_root, f.path)]):
            row["left"] += 1
            row["pages"].add(f.path)
    for docs_root, row in expected.items():
        mine = [u for u in updates if u.docs_root == docs_root and u.updated]
        row["tuple"] = (docs_root, len(mine), sum(u.words_added for u in mine), row["left"], len(row["pages"]))
    got = {tuple(r) for r in jobs.spelling_summary(spark, root).collect()}
    assert got == {row["tuple"] for row in expected.values()}


def test_publish_component_docs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    result = jobs.publish_component_docs(spark, root).collect()
    routes = {(r.request_id, r.table_key): r.status for r in jobs.route_sections(spark, root).collect()}
    assert {(r.request_id, r.table_key): r.status for r in result} == routes
    written = {(r.docs_root, r.path) for r in jobs.rewrite_pages(spark, root).collect()}
    for r in result:
        assert r.applied == (r.status == "updated")
        assert r.page_written == ((r.docs_root, r.path) in written)

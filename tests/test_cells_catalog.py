import json

import pytest

from logweave.plans import catalog

from conftest import assert_same


def test_first_n_per_type(spark, base, duck):
    rows = catalog.catalog_first_n_per_type(spark, base).collect()
    sizes = dict(duck.execute("SELECT cms_type, count(*) FROM content_catalog GROUP BY 1").fetchall())
    per = {}
    for r in rows:
        per.setdefault(r.cms_type, set()).add(r.cms_id)
    assert {t: len(v) for t, v in per.items()} == {t: min(2, n) for t, n in sizes.items()}


def test_json_export_round_trips(spark, base, duck):
    want = dict(duck.execute("SELECT cms_id, name FROM content_catalog").fetchall())
    for r in catalog.catalog_json_export(spark, base).collect():
        obj = json.loads(r.json)
        assert list(obj)[0] == "cms_id" and obj["cms_id"] == r.cms_id
        assert obj.get("name") == want[r.cms_id]
        assert ("name" in obj) == (want[r.cms_id] is not None)

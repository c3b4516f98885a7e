"""Reports on orders' shipping, traffic trust, campaigns and audits, on small rows made up here."""

import datetime as dt
import json
from decimal import Decimal

from vitrina import schemas
from vitrina.operators import audits


def test_audit_report_counts_distinct_errors(spark):
    error = {"err_text": "GET 404", "err_location": None, "stage": "cart"}
    rows = [{"audit_id": i, "run_id": run, "property_name": site, "device": "mobile", "errors": errors}
            for i, (run, site, errors) in enumerate([(1, "a", [error]), (4, "a", [error, error]), (3, "b", [])])]
    table = spark.createDataFrame(rows, " ".join(schemas.CHECKOUT_AUDITS.split()))
    found = {(r.site, r.best_audit_id, r.category, r.errors, r.example) for r in audits.audit_report(table).collect()}
    assert found == {("a", 1, "http_404", 1, "GET 404"), ("b", 2, None, 0, None)}

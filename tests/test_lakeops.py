import os

import pytest

from shoplake.plans import documents
from shoplake.plans.curation import curated_table_sql
from tests.compare import assert_same


@pytest.mark.parametrize("query,sql", [
    (documents.order_documents, documents.ORDER_DOCUMENTS_SQL),
    (documents.flatten_orders, documents.FLATTEN_ORDERS_SQL),
], ids=["order_documents", "flatten_orders"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, query, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source)


def test_flatten_then_nest_round_trip(spark, sf001):
    docs = documents.order_documents(spark, sf001)
    headers, parts, services = documents.flatten(docs)
    again = documents.nest_orders(headers, parts, services)
    assert docs.exceptAll(again).count() == 0 and again.exceptAll(docs).count() == 0

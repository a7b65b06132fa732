import pytest

from souk.operators import catalog as C
from souk.plans import catalog as jobs
from tests.builders import tables
from tests.oracle import assert_same, duck

CASES = [
    (jobs.product_documents, C.PRODUCT_DOCUMENTS_SQL),
    (jobs.admin_products, C.ADMIN_PRODUCTS_SQL),
    (jobs.pending_products, C.PENDING_PRODUCTS_SQL),
    (jobs.product_ratings, C.PRODUCT_RATINGS_SQL),
    (jobs.storefront, C.STOREFRONT_SQL),
    (jobs.seller_products, C.SELLER_PRODUCTS_SQL),
    (jobs.category_rankings, C.CATEGORY_RANKINGS_SQL),
    (jobs.products_in_categories, C.PRODUCTS_IN_CATEGORIES_SQL),
    (jobs.checkout_detail, C.CHECKOUT_DETAIL_SQL),
    (jobs.user_checkouts, C.USER_CHECKOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_purchase_history_matches_sql(spark, sf001):
    assert_same(jobs.purchase_history(spark, sf001), duck(sf001), C.PURCHASE_HISTORY_SQL)


def test_purchases_meet_reviews_before_they_carry_product_names(spark, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        C.purchase_history(tables(spark)).explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    # The plan is printed from its last step to its first.
    assert 0 < plan.index("hashpartitioning(product_id") < plan.index("hashpartitioning(user_id")

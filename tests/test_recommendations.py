"""Test recommendations for customers who have already purchased most of the catalogue."""

import pytest

from tallyhouse import schemas
from tallyhouse.learning import recommendations
from tallyhouse.runtime import settings
from tests.helpers import make_record, make_sale, count_shuffled_rows, make_star


@pytest.mark.parametrize("section_places", [256, 7])
def test_purchased_products_are_excluded_before_scoring(
    wide_spark, monkeypatch, section_places
):
    monkeypatch.setattr(
        recommendations, "SECTION_PLACES", section_places, raising=False
    )
    wide_spark.conf.set(settings.BROADCAST_BYTES_KEY, "1000000")
    wide_spark.conf.set("spark.sql.shuffle.partitions", "3")
    star = make_star(
        wide_spark,
        crm_cust_info=[
            make_record(schemas.CUSTOMERS, cst_id=customer_id)
            for customer_id in range(21)
        ],
        crm_prd_info=[
            make_record(schemas.PRODUCTS, prd_key=f"AA-BB-{n:02}") for n in range(70)
        ],
        crm_sales_details=[
            make_sale(customer_id, f"{n:02}")
            for customer_id in range(20)
            for n in range(60)
        ],
    )
    recommendations_df = recommendations.product_recommendations(star)
    expected = [
        (customer_key, rank, 60 + rank)
        for customer_key in range(1, 21)
        for rank in range(1, 6)
    ]
    best_sellers = [(21, rank, rank) for rank in range(1, 6)]
    assert (
        sorted(row[:3] for row in recommendations_df.collect())
        == expected + best_sellers
    )
    assert count_shuffled_rows(recommendations_df) <= 21 * 5

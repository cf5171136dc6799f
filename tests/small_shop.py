"""Two synthetic product catalogs, small enough to calculate every expected report by hand.

| pair  | cosine | tier   | prices      | confirmed |
|-------|--------|--------|-------------|-----------|
| 1, 11 | 1.00   | HIGH   | 100 and 80  | yes       |
| 1, 12 | 0.80   | MEDIUM | 100 and 102 | no        |
| 2, 13 | 0.96   | HIGH   | 200 and 260 | yes       |
| 2, 14 | 0.60   | LOW    | 200 and 50  | yes       |
| 3, 15 | 1.00   | HIGH   | none        | no        |

Our product 4 has no match, and the confirmed pair (1, 99) references an unknown product.
"""

from pathlib import Path

from tests.support import day, write_tables
from twinshelf.settings import EMBEDDING_DIM

# Product ID, name, price, category, and the leading components of the embedding.
OWN_PRODUCTS = [
    (1, "USB-C cable", "$100", "Electronics", [1, 0]),
    (2, "Two way radio", "$200", "Electronics", [0, 0, 1, 0]),
    (3, "Car jack", "ask", "Automotive", [0, 0, 0, 0, 1]),
    (4, "Rag doll", "$10", "Toys & Games", [0, 0, 0, 0, 0, 1]),
]
COMPETITOR_PRODUCTS = [
    (11, "USB C cable", "$80", "Electronics", [2, 0]),
    (12, "USB-C cable, long", "$102", "Electronics", [4, 3]),
    (13, "2 way radio", "$260", "Electronics", [0, 0, 24, 7]),
    (14, "Toy radio", "$50", "Toys & Games", [0, 0, 3, 4]),
    (15, "Jack", None, "Automotive", [0, 0, 0, 0, 3]),
]


def write_small_shop_tables(output_dir: Path) -> str:
    """Write the input tables for both catalogs to `output_dir`."""
    products = [
        (side, *row)
        for side, rows in (("LEFT", OWN_PRODUCTS), ("RIGHT", COMPETITOR_PRODUCTS))
        for row in rows
    ]
    return write_tables(
        output_dir,
        left_products=[
            (product_id, name, None, price, day(0))
            for product_id, name, price, *_ in OWN_PRODUCTS
        ],
        right_products=[
            (product_id, name, None, None, price, day(0))
            for product_id, name, price, *_ in COMPETITOR_PRODUCTS
        ],
        product_vectors=[
            (row[1], row[0], row[5] + [0] * (EMBEDDING_DIM - len(row[5])), day(0))
            for row in products
        ],
        category_replies=[(row[1], row[0], row[4], day(0)) for row in products],
        true_pairs=[(1, 11), (1, 11), (2, 13), (2, 14), (1, 99)],
        saved_searches=[(1, "radio", None, None, None)],
        listing_updates=[
            (1, "RIGHT", 13, "2 way radio", None, None, "$130", day(1), day(1)),
            (2, "LEFT", 1, "USB-C cable", None, None, "$25", day(2), day(2)),
        ],
        upload_records=[
            ("ours.csv", record_number, "LEFT", record, day(3))
            for record_number, record in enumerate(
                ["header", "1,usb-c CABLE,,100.00", "2,Radio,,$150", "5,Kite,,", "x"], 1
            )
        ],
    )

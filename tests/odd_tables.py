"""Synthetic edge-case input tables for tests, including intentionally malformed CSV records."""

from itertools import product

from tests.support import vector_at_angle, day

MAX_LONG_ID = 2**63 - 1

# (own price, competitor price): rounding ties, band boundaries, and zero, negative, missing and extreme prices.
PRICE_PAIRS = [
    ("$1,000", "950.04"),
    ("100", "95"),
    ("100", "90"),
    ("100", "$89.99"),
    ("100", "85"),
    ("200", "202.01"),
    ("500", "550"),
    ("1e3", "1.299,00"),
    ("0", "0"),
    ("0", "-1"),
    ("-$5", "-7"),
    ("-100", "-101"),
    ("-5", "5"),
    ("90", "110"),
    ("90", "109.99"),
    (".01", "99999999.99"),
    (None, "10"),
    ("10", "call"),
]
NAMES = [
    "Camera",
    "red bolt",
    " RED  gear ",
    "Weiß café\tcamera 100%",
    "weiss CAFÉ camera_2",
    "A B C D E",
    "A B F G H",
    "限定 🔥 men's 42\" - camera",
    "\t",
    " ".join(f"part{number}" for number in range(40)) + " red camera",
]
DESCRIPTIONS = [
    None,
    "",
    '  "quoted", with\na line break \\ ',
    "toy kite, KITE and lens " * 6,
    "Lens 🔥 cable",
]
REPLIES = [" Electronics", "electronics.", None, "", "Toys & Games", "Other\n"]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    left = []
    right = []
    vectors = []
    replies = []
    pairs = []
    for product_id, (own_price, competitor_price) in enumerate(PRICE_PAIRS, start=1):
        left.append(
            (
                product_id,
                NAMES[product_id % 10],
                DESCRIPTIONS[product_id % 5],
                own_price,
                day(0),
            )
        )
        right.append(
            (
                product_id + 1,
                NAMES[product_id * 3 % 10],
                DESCRIPTIONS[product_id % 4],
                " acme ",
                competitor_price,
                day(0),
            )
        )
        vectors.append((product_id, "LEFT", vector_at_angle(0, product_id), day(0)))
        vectors.append(
            (
                product_id + 1,
                "RIGHT",
                vector_at_angle(product_id * 2.5, product_id, length=3),
                day(product_id % 2 * 3),
            )
        )
        replies.append((product_id, "LEFT", REPLIES[product_id % 6], day(0)))
        replies.append((product_id, "RIGHT", REPLIES[product_id % 5], day(0)))
        pairs += [(product_id, product_id + 1)] * (product_id % 3)

    # A product with more tied match candidates than the limit, and candidates in every tier.
    left.append((123, "hub camera", "hub", "$100.00", day(0)))
    vectors.append((123, "LEFT", vector_at_angle(0), day(0)))
    for product_id, degrees in enumerate([20] * 25 + [40, 44, 50, 55, 60], start=100):
        right.append(
            (product_id, "hub camera", None, None, f"{product_id - 25}", day(0))
        )
        vectors.append((product_id, "RIGHT", vector_at_angle(degrees), day(0)))
    left.append((-MAX_LONG_ID, "far camera", None, "499.99", day(2)))
    right.append((MAX_LONG_ID, "far", None, " ", "100000000", day(0)))
    vectors.append((-MAX_LONG_ID, "LEFT", vector_at_angle(100, length=1e30), day(0)))
    vectors.append((MAX_LONG_ID, "RIGHT", vector_at_angle(101, length=1e-30), day(0)))

    left += [
        left[0],
        (2, "zzz tie", None, "100", day(0)),
        (3, "older", None, "1", day(-1)),
    ]
    left += [
        (4, "  ", "x", "1", day(1)),
        (50, None, None, "NaN", day(0)),
        (51, "no vector", None, "(5)", day(0)),
    ]
    right += [
        (2, right[0][1], right[0][2], "zeta", right[0][4], day(0)),
        (60, "", None, None, "5\n", day(0)),
    ]
    vectors += [
        vectors[0],
        (50, "LEFT", vector_at_angle(1), day(0)),
        (60, "RIGHT", vector_at_angle(0), day(0)),
        (1, "OTHER", vector_at_angle(0), day(0)),
        (1, "LEFT", None, day(5)),
        (2, "LEFT", vector_at_angle(0, length=0), day(5)),
        (3, "LEFT", [float("nan"), *vector_at_angle(90)[1:]], day(5)),
        (4, "LEFT", [None, *vector_at_angle(90)[1:]], day(5)),
        (5, "LEFT", [float("-inf"), *vector_at_angle(90)[1:]], day(5)),
        (51, "LEFT", vector_at_angle(0)[:384], day(5)),
        (6, "LEFT", vector_at_angle(30, 6), day(0)),
        (100, "RIGHT", vector_at_angle(170), day(1)),
        (129, "RIGHT", vector_at_angle(5), day(2)),
    ]
    replies += [
        (1, "LEFT", "Automotive", day(-1)),
        (5, "LEFT", None, day(1)),
        (3, "LEFT", "Zoo", day(0)),
    ]
    replies += [
        (123, "LEFT", "Electronics", day(0)),
        (999, "LEFT", "Automotive", day(0)),
    ]
    pairs += [
        (123, 101),
        (123, 128),
        (123, 100),
        (50, 2),
        (51, 2),
        (999, 998),
        (999, 998),
        (-MAX_LONG_ID, MAX_LONG_ID),
        (70, 71),
    ]

    terms = [
        "camera",
        "CAMERA",
        "%",
        "_",
        "'s",
        "é",
        "🔥",
        "ss",
        " ",
        "",
        None,
        "no such thing",
    ]
    price_ranges = [None, "All", "$0-100", "$100-500", "$500-1000", "$1000+", "cheap"]
    searches = [
        (
            search_id,
            term,
            [None, 0.9, 0.0][search_id % 3],
            price_range,
            [None, 2, 0, 100][search_id % 4],
        )
        for search_id, (term, price_range) in enumerate(product(terms, price_ranges))
    ]
    start_times = [day(1), day(1 - 1 / 24), day(0)] * 2 + [day(1)]
    history = [
        (
            query_id,
            ["FROM PRODUCT_MATCHES_AI", "from product_matches_ai", None][query_id % 3],
            duration,
            None,
            None,
            start_time,
        )
        for query_id, (duration, start_time) in enumerate(
            product([None, 5, 120000, 120000], start_times)
        )
    ]
    keywords = [
        ("camera ", "Electronics"),
        ("Lens", " electronics"),
        ("LENS", "Electronics"),
        ("kite", "Toys & Games"),
    ]
    keywords += [
        ("toy", "Toys & Games"),
        ("lens", "Health & Beauty"),
        ("café", "Home & Garden"),
        ("red bolt", "Other"),
    ]
    return {
        "left_products": left,
        "right_products": right,
        "true_pairs": pairs,
        "product_vectors": vectors,
        "category_replies": replies,
        "upload_records": _make_upload_records(),
        "listing_updates": _make_listing_updates(),
        "query_history": history,
        "category_keywords": keywords,
        "saved_searches": searches,
    }


def _make_upload_records() -> list[tuple]:
    files = {
        ("left_a.csv", "LEFT"): [
            "id,name,description,price",
            '1,Camera,"42"" LCD, black","$1,299.00"',
            "2, two  spaces ,NULL,\\N",
            '3,"null","",call',
            ' "4" , 12" pan , " kept\nbreak " , 100',
            '5,"never closed,d,1',
            '6,"closed"late,d,1',
            "+007,signed,back\\slash,5",
            "7,signed,back\\slash,5",
            "7,signed,back\\slash,5",
            "",
            "   ",
            "\t",
            "id,name,description,price",
            "8,short",
            "9,long,d,1,extra",
            ",no id,d,1",
            '" 10",padded id,d,1',
            "1.0,decimal id,d,1",
            "١,other digits,d,1",
            f"{MAX_LONG_ID + 1},huge id,d,1",
            f"{-MAX_LONG_ID - 1},least id,d,1",
            f"11,{'🔥' * 500},{'d' * 2000},{'1' * 50}",
            f"12,{'n' * 501},d,1",
            f"x,{'n' * 501},d,1",
            '13,n,"' + '""' * 30_000 + '",1',
        ],
        ("right_a.csv.gz", "RIGHT"): [
            "1,header,is,skipped,anyway",
            "2,camera,,Acme,$500",
            f"3,n,d,{'m' * 201},1",
        ],
        ("right_b.csv", "RIGHT"): ["id,name,description,manufacturer,price"],
        ("truth_a.csv", "TRUTH"): [
            "left_id,right_id",
            "1,2",
            '"1", 2 ',
            "1,NULL",
            "1",
            "1,2,",
            "-3,+4",
        ],
        ("notes.csv", "NOTES"): ["a", "b"],
    }
    return [
        (file_name, record_number, kind, record, day(30))
        for (file_name, kind), records in files.items()
        for record_number, record in enumerate(records, start=1)
    ]


def _make_listing_updates() -> list[tuple]:
    changes = [
        ("RIGHT", 2, "cam", "$5.00", 1.5),
        ("RIGHT", 2, "cam", "5", 1.6),
        ("RIGHT", 2, "cam", None, 2),
        ("RIGHT", 2, "cam", "call", 2),
        ("RIGHT", 2, " ", "899.95", 2.5),
        ("RIGHT", 2, "cam", "900", 4),
        ("RIGHT", 2, "cam", "800", 4),
        ("RIGHT", 2, "late", "1", -3),
        ("RIGHT", 3, "same instant as the load", "1", 0),
        ("LEFT", 2, " straße ", "0", 1),
        ("LEFT", 4, None, "7", 6),
        ("LEFT", 70, "new", "10", 1),
        ("RIGHT", 71, "new", "-10", 4),
        ("RIGHT", 71, "new", "12", 3),
        ("THIRD", 2, "another retailer", "3", 9),
        ("LEFT", -MAX_LONG_ID, "before its load", "3", 1),
    ]
    updates = [
        (
            update_id,
            retailer,
            product_id,
            name,
            " text ",
            [" acme", None, "ACME"][update_id % 3],
            price,
            day(day_offset),
            day(10),
        )
        for update_id, (retailer, product_id, name, price, day_offset) in enumerate(
            changes
        )
    ]
    return updates + updates[::3]

"""Generate small test exports in which nearly every value is an edge case.

All data, including the corrupted text, is synthetic. Values are sampled from small pools, so
duplicates, ties, conflicts and unmatched join keys are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime

ORDER_IDS = [
    *(f"o{i}" for i in range(60)),
    *["busy"] * 12,
    "O1",
    " ",
    "",
    "é",
    "😀",
    "￮",
    None,
]
CUSTOMER_IDS = [*(f"c{i}" for i in range(40)), " "]
PRODUCT_IDS = [f"p{i}" for i in range(45)]
SELLER_IDS = [f"s{i}" for i in range(14)]
ZIP_PREFIXES = [*(f"{i:05}" for i in range(1000, 1012)), "1000", "", None]
STATES = [*"AA BB CC DD EE FF GG HH II JJ KK aa".split(), " AA", "", None]
CATEGORIES = [
    "toys",
    "toys",
    "tools",
    "books",
    "TOYS",
    " toys",
    "unnamed",
    "rare",
    None,
]
CITIES = [
    "são josé",
    "SÃO JOSÉ",
    "são  josé",
    " sao jose ",
    "d'el-rei",
    "vila\tnova",
    "́",
    " ",
    "",
    None,
]
STATUSES = [
    *["delivered"] * 8,
    *[
        " Delivered ",
        "DELIVERED",
        "delivered\t",
        "shipped",
        "shipped ",
        "canceled",
        "unavailable",
    ],
    *["created", "  ", "", None],
]
# DST transitions in the test session's time zone: 2024-03-10 02:30 does not exist, and
# 2024-11-03 01:30 occurs twice.
VALID_TIMESTAMPS = [
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-29 08:00:00",
    "2024-03-10 02:30:00",
    "2024-06-30 23:59:59",
    "2024-07-01 00:00:00",
    "2024-10-16 00:00:00",
    "2024-11-03 01:30:00",
    "2024-11-15 00:00:00",
    "2024-11-15 02:00:00",
    "2024-11-15 02:00:01",
    "2024-12-24 18:00:00",
]
INVALID_TIMESTAMPS = [
    "2023-02-29 08:00:00",
    "2024-01-05",
    "2024-1-5 1:02:03",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00.5",
    "0000-00-00 00:00:00",
    "",
]
TIMESTAMPS = [*VALID_TIMESTAMPS * 5, *INVALID_TIMESTAMPS, *[None] * 6]
AMOUNTS = [
    *[
        "100",
        "99.99",
        "50",
        "500.00",
        "0.01",
        "10.10",
        "1.005",
        "2.675",
        " 7.5 ",
        "+3",
        ".5",
    ]
    * 3,
    *[
        "5.",
        "1e2",
        "2.5E-1",
        "0",
        "-0",
        "-4.20",
        "12,90",
        "$5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
    ],
    *["0x10", "\t3", "3\n", "１２", "1 2", ".", "", None],
]
SCORES = [
    *"1122345",
    " 5",
    "4.0",
    "3.5",
    "2.99",
    "5.01",
    "0.99",
    "0",
    "6",
    "1e0",
    "five",
    "",
    None,
]
COMMENTS = [
    "Bom, muito BOM!",
    'disse "nunca"\r\nchegou\\',
    "atraso atraso\ratraso2dias",
    "ótimo ÓTIMO ótimo 📦",
    "longo " * 4_000 + "fim",
    '",\n"',
    "\n",
    " ",
    "   ",
    "",
    None,
    None,
]
ITEM_LINES = [
    "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
    '"order_id",order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value',
    "o1,1,p1,s1,2024-01-05 10:00:00,10.50,2",
    '"o,1"," 2 ","say ""hi""","","2024-01-05 10:00:00", -1e2 ,"0"',
    '"""",+7,"a\nb", s1 ,,,',
    '"' + 'x""' * 5_000 + '",1,p1,s1,,1,1',
    ",,,,,,",
    ",,,,,",
    ",,,,,,,",
    'o"1,1,p1,s1,,1,1',
    '"o1"x,1,p1,s1,,1,1',
    ' "o1",1,p1,s1,,1,1',
    '"o1,1,p1,s1,,1,1',
    "o1,2147483647,p1,s1,,1,1",
    "o1,2147483648,p1,s1,,1,1",
    "o1,1.0,p1,s1,,1,1",
    "o1, ,p1,s1,,1,1",
    "o1,1,p1,s1,2024-02-30 10:00:00,1,1",
    "o1,1,p1,s1,,NaN,1",
    "o1,1,p1,s1,,1,1\n",
    "\t",
    "  ",
    "",
    None,
]
METRICS = [
    json.dumps(
        {
            "job_run_at": "2024-05-01T02:00:00",
            "duration_seconds": 1.5,
            "total_records": 7,
            "output_path": "/out",
            "status": "SUCCESS",
        },
        indent=2,
    ),
    '{"status": "SUCCESS", "total_records": "7", "duration_seconds": "1", "output_path": 5}',
    '{"status": "SUCCESS", "total_records": 7.5, "duration_seconds": 3, "job_run_at": 20240501}',
    '{"status": "SUCCESS", "total_records": [7], "duration_seconds": null, "output_path": {}}',
    ' {"status": "SUCCESS", "total_records": -9007199254740993, "duration_seconds": 1e3}\n',
    '{"status": "success"}',
    '{"status": "SUCCESS "}',
    '{"status": ["SUCCESS"]}',
    '{"Status": "SUCCESS"}',
    '{"run": {"status": "SUCCESS"}}',
    "{}",
    '{"status": "SUCCESS", "total_rec',
    '{"status": "SUCCESS"} trailing',
    '{"status": "SUCCESS"}{"status": "SUCCESS"}',
    '{"status": "SUCCESS"}]',
    '{"status": "SUCCESS"},0]',
    '[{"status": "SUCCESS"}]',
    "{'status': 'SUCCESS'}",
    "null",
    "7",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every export, respecting its unique key and non-null constraints."""
    rng = random.Random(seed)

    def sample_records(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def sample_keyed_records(key: str, ids: list, **pools: list) -> list[dict]:
        return [
            {key: value, **record}
            for value, record in zip(ids, sample_records(len(ids), **pools))
        ]

    def add_duplicates(records: list[dict]) -> list[dict]:
        all_records = records + rng.choices(records, k=len(records) // 5)
        return rng.sample(all_records, len(all_records))

    order_pools = {
        "customer_id": [*CUSTOMER_IDS, "stranger", "", None],
        "order_status": STATUSES,
        "order_purchase_timestamp": TIMESTAMPS,
        "order_approved_at": TIMESTAMPS,
        "order_delivered_carrier_date": TIMESTAMPS,
        "order_delivered_customer_date": TIMESTAMPS,
        "order_estimated_delivery_date": TIMESTAMPS,
    }
    orders = sample_records(110, order_id=ORDER_IDS, **order_pools)
    export_times = [datetime(2024, 11, 15), datetime(2025, 1, 14, 23, 59, 59, 999_999)]
    export_times += [datetime(2025, 1, 15, hour) for hour in (0, 5, 6)] + [
        datetime(2025, 3, 9, 2)
    ]
    order_pools["order_purchase_timestamp"] = [
        *TIMESTAMPS,
        "2025-01-10 09:00:00",
        "2025-02-01 09:00:00",
    ]
    order_pools["order_estimated_delivery_date"] = [
        *TIMESTAMPS,
        *["2025-03-09 02:00:00"] * 20,
    ]
    versions = (
        sample_records(80, order_id=[*ORDER_IDS[30:], "new1", "new2"], **order_pools)
        + orders[:10]
    )
    update_metadata = sample_keyed_records(
        "update_id", rng.sample(range(-50, 500), 90), exported_at=export_times
    )

    edge_case_ints = [None, 0, -3, 1, 20, 2_000, 2**31 - 1]
    review_times = [*map(datetime.fromisoformat, VALID_TIMESTAMPS), None]
    items = sample_records(
        220,
        order_id=[*ORDER_IDS, "new1"],
        order_item_id=[1, 1, 2, 3, None],
        product_id=[*PRODUCT_IDS, "unlisted", "", None],
        seller_id=[*SELLER_IDS, "unlisted", None],
        shipping_limit_date=TIMESTAMPS,
        price=AMOUNTS,
        freight_value=[*AMOUNTS, *["0"] * 30],
    )
    locations = sample_records(
        260,
        geolocation_zip_code_prefix=ZIP_PREFIXES[1:],
        geolocation_lat=[
            *(rng.gauss(-20, 0.6) for _ in range(60)),
            -33.75,
            5.27,
            5.270001,
            None,
        ],
        geolocation_lng=[
            *(rng.gauss(-45, 0.6) for _ in range(60)),
            -73.99,
            -34.79,
            float("nan"),
        ],
        geolocation_city=CITIES,
        geolocation_state=[*["AA"] * 80, *STATES],
    )
    return {
        "shop_orders": add_duplicates(orders),
        "order_updates": add_duplicates(
            [
                {**metadata, **version}
                for metadata, version in zip(update_metadata, versions)
            ]
        ),
        "order_items": add_duplicates([*items, {"seller_id": "loner"}, {}]),
        "order_payments": add_duplicates(
            sample_records(
                170,
                order_id=[*ORDER_IDS, "unordered"],
                payment_sequential=[1, 2, None],
                payment_type=[
                    "voucher",
                    " Voucher ",
                    "wallet",
                    "WALLET",
                    "card",
                    " ",
                    "",
                    None,
                ],
                payment_installments=[0, 1, 12, -1, None],
                payment_value=[
                    100.0,
                    101.0,
                    101.01,
                    99.0,
                    49.0,
                    0.005,
                    1.005,
                    0.0,
                    -5.0,
                    None,
                ],
            )
        ),
        "order_reviews": add_duplicates(
            sample_records(
                200,
                review_id=["r1", "r2", "R2", None],
                order_id=ORDER_IDS,
                review_score=SCORES,
                review_comment_title=["título", " ", "", None],
                review_comment_message=COMMENTS,
                review_creation_date=review_times,
                review_answer_timestamp=[
                    *review_times,
                    datetime(2024, 5, 1, 1, 2, 3, 450),
                ],
            )
        ),
        "shop_customers": sample_keyed_records(
            "customer_id",
            CUSTOMER_IDS,
            customer_unique_id=[*(f"b{i}" for i in range(24)), "", None],
            customer_zip_code_prefix=ZIP_PREFIXES,
            customer_city=CITIES,
            customer_state=STATES,
        ),
        "products": sample_keyed_records(
            "product_id",
            PRODUCT_IDS,
            product_category_name=CATEGORIES,
            product_name_lenght=edge_case_ints,
            product_photos_qty=edge_case_ints,
            product_weight_g=[None, 0, -1, 500, 501, 5_000, 5_001],
            product_length_cm=edge_case_ints,
            product_height_cm=edge_case_ints,
            product_width_cm=edge_case_ints,
        ),
        "sellers": sample_keyed_records(
            "seller_id",
            SELLER_IDS,
            seller_zip_code_prefix=ZIP_PREFIXES[:6],
            seller_city=CITIES,
            seller_state=STATES,
        ),
        "geolocation": add_duplicates(locations),
        "category_translation": [
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in [
                ("toys", "play"),
                ("tools", "work"),
                ("books", "work"),
            ]
            + [("unnamed", None)]
        ],
        "item_csv_lines": [
            {"line_id": line_id, "file_name": "items.csv", "line_text": text}
            for line_id, text in enumerate(ITEM_LINES)
        ],
        "job_runs": [
            {**run, "metrics_json": METRICS[run["run_id"] % len(METRICS)]}
            for run in sample_keyed_records(
                "run_id",
                list(range(4 * len(METRICS))),
                run_date=[date(2024, 5, day) for day in (*[1] * 10, *range(2, 32))],
                attempt=[1, 2, 3],
            )
        ],
    }

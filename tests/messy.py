"""Small test tables of edge-case values. All data is synthetic, including the transcripts and malformed files.

The data is skewed: one lead accounts for a third of the rows. Timestamps fall on three-hour intervals with up to one
microsecond of jitter, so ties and gaps of exactly 6, 24, 72 and 168 hours are common. They include an hour skipped
by a daylight saving transition.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

from dunlin.functions.csv_text import BYTE_ORDER_MARK

KNOWN_LEADS = [
    "busy",
    "Busy",
    " busy",
    "é",
    "😀",
    "ｚ",
    *(f"L{index}" for index in range(60)),
]
DUE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    -5.0,
    -1.0,
    -0.5,
    0.0,
    -0.0,
    1000.0,
    1000.0,
    2500.5,
    8000.0,
    8000.0,
    64000.25,
    3e5,
]
BUCKETS = [None, "0-30", "0-30", "31-60", "180+"]
STATES = [None, "North", "North", "NORTH", "North ", "St. O'Neil, `Outer`", "Éire"]
ACTIONS = [None, "Call", *["message", "bot", "call", "visit"] * 3]
TARGETS = [None, nan, inf, -0.2, 1.5, 0.0, 0.0, 0.5, 0.5, 1.0]
STATUSES = [
    None,
    "sent",
    "SENT",
    "ſent",
    "DELIVERED",
    "delivered ",
    "READ",
    " READ",
    "REPLIED",
    "FAILED",
    "FAILED",
]
DISPOSITIONS = [
    None,
    "ANSWERED",
    "ANSWERED",
    "answered",
    "NO ANSWER",
    "NO ANSWER",
    "BUSY",
]
MALFORMED_DURATIONS = ["12d", "NaN", "1e999", "0x1p3", "7\n", "٣", "1,2"]
DURATIONS = [
    None,
    "0",
    "72",
    " 45.5 ",
    "+8",
    "1e2",
    "-1",
    ".5",
    "5.",
    *MALFORMED_DURATIONS,
]
OUTCOMES = [None, "MET", "met", "DOOR_LOCKED", "DOOR LOCKED", "SHIFTED", "SHIFTED"]
COORDINATES = [
    (0.0, 0.0),
    (999.0, 999.0),
    (nan, 70.0),
    (None, 70.0),
    (12.0, None),
    (90.0, 180.0),
    (-90.0, -180.0),
]
REMARKS = [
    None,
    "  ",
    "Promise-to-pay",
    "promise_7",
    "no compromise, promised",
    'said "MOVED"\nrefused',
    "unpaid, épaid, paid2, disputé",
    "😀paid😀",
    "𠀀moved 𝟗refused",
    "x " * 5000 + "dispute",
]
TRANSCRIPTS = [
    None,
    "{}",
    "[]",
    "null",
    "no audio",
    '{"intent":"pay"',
    '{"intent":"pay"} and more',
    '{"intent":"pay"},{"intent":"later"}',
    '[{"intent":"pay"}]',
    "{'intent':'pay'}",
    '{"intent":"pay","sentiment":1,"turns":[{"speaker":"lead","text":"I will pay"}]}',
    ' {"sentiment":-2.5e-1,\n"intent":"l\\u0061ter","turns":"none"} ',
    '{"intent":"dispute","sentiment":"0.5","turns":[7,null,{"speaker":"lead"}]}',
    '{"intent":7,"sentiment":0.125}',
    '{"intent":"PAY","sentiment":true}',
    '{"meta":{"intent":"pay","sentiment":1},"intent":"refuse","sentiment":[1]}',
    '{"intent":"wrong_number","sentiment":null}',
]
RAW_INPUT_FILES = [
    ("messages", ""),
    ("messages", "lead_code,status,sent_at"),
    ("messages", "\nlead_code,status,sent_at\nL1,READ,2025-03-20 10:00:00\n"),
    ("messages", "Lead_Code,status,sent_at\nL1,READ,2025-03-20 10:00:00\n"),
    ("messages", "lead_code,status,status,sent_at\nL1,READ,7,2025-03-20 10:00:00\n"),
    ("messages", 'lead_code,"status,sent_at\nL1,READ,2025-03-20 10:00:00\n'),
    ("letters", "lead_code,pages\nL1, 2\nL2,+3\n"),
    (
        "messages",
        f'{BYTE_ORDER_MARK} sent_at ,"status",route,lead_code,route\r\n'
        "2025-04-20T10:00:00.123456,READ,1.5,new,x\r\n\r\n"
        '2025-03-09 02:30:00,"sent","a, b",busy,x\r\n'
        '2025-05-01 00:00:00,"NA",,N/A,x\r\n'
        "NULL,REPLIED,r, L2,x\r\n"
        "2025-02-30 10:00:00,READ,r,L1,x\r\n"
        "2025-03-01 24:00:00,READ,r,L1,x\r\n"
        "2025-03-01 23:59:60,READ,r,L1,x\r\n"
        "2025-03-01 10:00,READ,r,L1,x\r\n"
        " 2025-03-01 10:00:00,READ,r,L1,x\r\n"
        "2025-03-01 10:00:00.1234567,READ,r,L1,x\r\n",
    ),
    (
        "sms_receipts",
        'lead_code,status\nL3,DELIVERED\nL3,DELIVERED\n,\n \nL4\nL4,a,b\nL4,"cut\nL4,a"b\nL4,"a"b\nL5,ok\r',
    ),
    (
        "placed_calls",
        "duration,disposition,start_time,lead_code\n"
        "1e7,ANSWERED,2025-04-02 09:00:00,L7\n12d,BUSY,,L7\n -4 ,null,2025-01-01 09:00:00,other\n",
    ),
    (
        "callbacks",
        "lead_code,start_time,disposition,duration,transcript_json\n"
        'L8,2025-04-03 09:00:00,ANSWERED,NaN,"{""intent"":""pay"",""pad"":['
        + '"""",' * 20000
        + '0]}"\n',
    ),
]


def generate_messy_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def sample_lead_code():
        unknown_code = choice(["closed", "BUSY", "l1", " L2 "])
        return (
            "busy"
            if rng.random() < 1 / 3
            else choice([None, unknown_code, *KNOWN_LEADS[: rng.randint(3, 60)]])
        )

    def sample_timestamp():
        base_time = datetime(2025, 3, 9, 2, 30) + timedelta(
            hours=3 * round(rng.gauss(0, choice([8, 150])))
        )
        return (
            None
            if rng.random() < 0.08
            else base_time + timedelta(microseconds=choice([0, 0, 0, 1, -1]))
        )

    def sample_coordinates():
        near_origin = (
            0.02 * rng.randint(-3, 3) + 0.01,
            0.02 * rng.randint(-4, 4) + 0.01,
        )
        return choice(COORDINATES) if rng.random() < 0.25 else near_origin

    def generate_log_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10) + [("busy", *rows[0][1:])] * 25

    def sample_target():
        return choice(TARGETS) if rng.random() < 0.4 else round(rng.random(), 2)

    files = [
        (index, feed, datetime(2025, 4, 1 + index % 3, 9), content)
        for index, (feed, content) in enumerate(RAW_INPUT_FILES)
    ]
    return {
        "leads": [
            (code, choice(DUE_AMOUNTS), choice(BUCKETS), choice(STATES))
            for code in KNOWN_LEADS
        ],
        "train_examples": [
            (3 * index - 20, sample_lead_code(), choice(ACTIONS), sample_target())
            for index in range(300)
        ],
        "test_examples": [
            (index, sample_lead_code(), choice([*ACTIONS, "letter"]))
            for index in range(80)
        ],
        "messages": generate_log_rows(
            400, lambda: (sample_lead_code(), choice(STATUSES), sample_timestamp())
        ),
        "sms_receipts": generate_log_rows(
            150, lambda: (sample_lead_code(), choice(STATUSES))
        ),
        "placed_calls": generate_log_rows(
            250,
            lambda: (
                sample_lead_code(),
                sample_timestamp(),
                choice(DISPOSITIONS),
                choice(DURATIONS),
            ),
        ),
        "callbacks": generate_log_rows(
            200,
            lambda: (
                sample_lead_code(),
                sample_timestamp(),
                choice(DISPOSITIONS),
                choice(DURATIONS),
                choice(TRANSCRIPTS),
            ),
        ),
        "field_visits": generate_log_rows(
            200,
            lambda: (
                sample_lead_code(),
                sample_timestamp(),
                choice(OUTCOMES),
                *sample_coordinates(),
                choice(REMARKS),
            ),
        ),
        "log_files": files + files[-4:],
        "action_costs": [
            ("message", 0.0),
            ("bot", 45.0),
            ("call", 220.0),
            ("visit", 950.0),
            ("legal", 5000.0),
        ],
    }

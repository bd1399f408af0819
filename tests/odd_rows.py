"""Edge-case rows to append to the standard tables. All texts and addresses are synthetic."""

import datetime as dt
from itertools import cycle
from math import inf, nan

LARGE_ID_OFFSET = 2**40

TEXTS = [
    None,
    "",
    " ",
    "\xa0\t\x1c",
    "\u200b",
    "NA",
    "x",
    "123 !!!",
    "ĐẸP quáááá!!! ?!?! ... ~_*",
    "e\u0302m ái NỘI THẤT no\u0323\u0302i tha\u0302\u0301t",
    "nội-\r\n thất a-\n-\nb c- \r d\re",
    "gửi an.le@example.com, @example.com và hộ@thu.example nhé",
    "xem https://example.com/a?b=1. và awww.example.com www.example.com/",
    "đi 5000km giá 1.200,5 máy 1.5l 4×4 m² ٣٤",
    "êm ❤\ufe0f 🤷\u200d♂\ufe0f 👍👍👍 𝐀depz 𝐀1 𝐀𝐀𝐀𝐁 depz",
    "a+b a+ b trâuz đôlz trsz tlez ơ ơ ơ đ.cơ g/l/b Ktz êmmm",
    'nói "hay", \\"thật\\"\r\n\x00"dòng hai\\',
    "ô tô điện  có\tNội Thất\u1680đẹp\u2028",
    "cũng",
    "Cũng  thì\t nha cũng_thì",
    "xe đẹp quá " * 400,
]
LABELS = ["positive", "negative", "neutral", None, "positive", "negative", "neutral"]
SPLITS = ["train", "val", "test"]
CSV_FILES = [
    "",
    "\ufeff",
    "\n\r\n\n",
    "\ufeff\r\ncomment\r\n",
    'comment\n""\n\n \n,',
    "Comment, comment \na,b",
    "brand,label\nx,positive",
    ",,comment\n1,2,3",
    'TEXT,Label,split,,a.b`c\r\n"hai\r\ndòng\rnữa ""đẹp""\\",mixed,x,y,z\r\nngắn\r\n1,2,3,4,5,6',
    'text,comment,"Like  Count"\nkhông,"NA",3\n"",!!!,""\n',
    'comment,label\n"' + 'rất ""dài"",\n' * 3000 + '",neutral',
]
SCORES = [
    ("single", 1, [0.2, 0.7, 0.1]),
    ("zeros", 0, [0.0, -0.0, 0.0]),
    ("zeros", 2, [-0.0, 0.0, 1.0]),
    ("zeros", 1, [1.0, 1.0, 0.0]),
    ("mixed", 0, [0.5, 0.5, 0.0]),
    ("mixed", 0, [1.0, 1.0, 0.0]),
    ("huge", 1, [1e300, -1e300, 5e-324]),
    ("huge", 0, [-1e300, 1e300, 0.0]),
    ("broken", 0, [nan, 0.5, 0.5]),
    ("broken", 1, [0.5, -inf, 0.5]),
    ("broken", 1, [0.5, None, 0.5]),
    ("broken", 2, [0.25, 0.25, 0.25, 0.25]),
    ("broken", 2, None),
    ("broken", 3, [0.2, 0.3, 0.5]),
    ("broken", None, []),
    *(
        (run, 2, [0.0, 0.0, 1.0])
        for run in ("logistic", "boosted", "fnn", "svm", "svm_margin")
    ),
]
DATES = [
    "29/2/2024",
    "29/2/1900",
    "29/2/1500",
    "10/10/1582",
    "1/1/0000",
    "1/1/0001",
    "13/13/2020",
]
DATES += [
    "2/30/2020",
    "0/2020",
    "2020/12",
    "١/٢/٢٠٢٠",
    "1/2/20201",
    "2020-1-2\n",
    "+2020-1-2",
    "",
]


def _make_comments(id_column: str) -> list[dict]:
    return [
        {
            id_column: LARGE_ID_OFFSET + i,
            "split": split,
            "comment": text,
            "label": label,
            "brand": text,
        }
        for i, (text, split, label) in enumerate(
            zip([text for text in TEXTS for _ in SPLITS], cycle(SPLITS), cycle(LABELS))
        )
    ]


EDGE_CASE_ROWS = {
    "car_comments": _make_comments("comment_id"),
    "segmented_comments": _make_comments("row_id"),
    "comment_files": [
        {
            "file_id": LARGE_ID_OFFSET + i,
            "split": split,
            "file_name": f"{i}.csv",
            "csv_text": text,
        }
        for i, (text, split) in enumerate(zip(CSV_FILES, cycle(SPLITS)))
    ],
    "score_requests": 2
    * [
        {
            "request_id": LARGE_ID_OFFSET + i,
            "submitted_at": dt.datetime(2025, 3, 2) - dt.timedelta(microseconds=i % 2),
            "model_name": name,
            "request_text": text,
        }
        for i, (text, name) in enumerate(
            zip(
                [*TEXTS, "𝐀" * 100, "𝐀" * 101],
                cycle(["FNN", "svm", "Logistic", None, "", "svm "]),
            )
        )
    ],
    "class_scores": [
        {
            "score_id": LARGE_ID_OFFSET + i,
            "run_name": run,
            "comment_id": LARGE_ID_OFFSET + 1,
            "label": label,
            "scores": scores,
        }
        for i, (run, label, scores) in enumerate(SCORES)
    ],
    "review_videos": [
        {
            "video_id": LARGE_ID_OFFSET + i,
            "fetched_at": dt.datetime(2025, 3, 1),
            "published": text,
            "rating": rating,
        }
        for i, (text, rating) in enumerate(zip(DATES, cycle([nan, None, 0.0, -0.0])))
    ],
    "slang_lines": [
        {"line_no": LARGE_ID_OFFSET + i, "list_name": "main", "line_text": line}
        for i, line in enumerate(
            ["\xa0zz\x85:\x1c z z", "nhấtb: hay", "&: và", "a b c", ":"]
        )
    ],
    "stopword_lines": [{"line_no": LARGE_ID_OFFSET, "line_text": "#\u2003(A|B)"}],
    "compound_lines": [{"line_no": LARGE_ID_OFFSET, "line_text": "A+B \u2003a+"}],
    "saved_terms": [],
    "saved_units": [],
    "tagger_features": [],
    "tagger_transitions": [],
}

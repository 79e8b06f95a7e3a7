"""Generate a small version of every input table, covering many edge cases.

All data is synthetic, including the deliberately corrupted payloads and files.
"""

import csv
import io
import json
import random
from datetime import timedelta

from tests.brute_force.data import EMOTIONS
from tests.builders import timestamp_at, to_epoch_millis, write_table

PROJECTS = ["tide", "tide", "tide", "vote", "all", "007", "Zug/é x=1"]
FIRST_ID = 2**60

STOP_WORDS = "the a is not it the don't do".split()
LEXICON = {
    "joy": "joy positive",
    "love": "joy positive trust",
    "hope": "anticipation joy positive surprise",
    "calm": "positive",
    "fear": "fear negative",
    "panic": "fear negative surprise",
    "storm": "anger negative",
    "mouse": "disgust fear",
    "die": "negative sadness",
    "hate": "anger disgust negative",
    "day": "",
    "happy": "joy positive",
    "loving": "trust anticipation",
    "not": "negative",
    "Grief": "sadness",
    "bad luck": "negative",
    'tab\t"quote"': "trust",
    "null": "negative",
    "NA": "joy",
    None: "anger",
}
LEMMA_FORMS = [
    ("mice", "n", "mouse"),
    ("mice", "n", "mouse"),
    ("mice", "n", "rodents"),
    ("mice", "v", "a"),
    ("mouse", "n", "rat"),
    ("gale", "n", "storm"),
    ("gale", "n", "winds"),
    ("rain", "a", "joy"),
]
WORDS = """
    joy JOY Joy! loved love hoping hopes calm fear feared panic storm storms Gale mice dying hate
    day days happy loving grief Grief null rain rt RT the The a is not it it's don't doing
    ferry ferries harbour ticket queue bridge lantern market #tide @someone https://t.example/x
    storm-21 İstanbul ΟΔΟΣ 東京 été ½ a_b 🙂 "quoted" back\\slash comma, 1.50 {"id":1}
""".split() + ["café", "line\nbreak", "\t"]
EDGE_CASE_TEXTS = [None, "", " \n", "🙂🙂", "the a is", "joy fear " * 3000 + "panic"]
LANGUAGES = ["en"] * 9 + ["EN", "en-gb", "fr-en", "en_US", "eng", "de", "", "-", None]
HASHTAGS = ["Tide", "tide", "vote", "ÉTÉ", "été", " x", "rain", "", None]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"\x0c",
    b'{"id":1,"text":"\xff"}',
    b'{"id":1,"text":"\xed\xa0\x80"}',
    b'\xef\xbb\xbf{"id":1}',
    b'{"id":1,"text":"raw\ttab"}',
    b'{"id":1,"other":"raw\nbreak"}',
    *(line.strip().encode() for line in r"""
            try again later
            {"id":1,"text":"cut of
            {"id":1,"text":"cut off"
            {"id":1} trailing
            {"id":1}{"id":2}
            {"id":1},{"id":2}
            {"id":1},{"end":true}]}
            {"id":1}],"items":[{"id":2}
            {"id":1,}
            {'id':1}
            {id:1}
            {1:2}
            {"id":01}
            {"id":1.}
            {"id":+1}
            {"id":NaN}
            {"id":1,"x":-Infinity}
            {"id":1,"x":"\q"}
            {"id":1,"user":{"id":tru}}
            {"id":1} // comment
            [{"id":1}]
            []
            null
            true
            -12.5
            "{\"id\":1}"
            {}
            {"id":null,"text":"storm 21 without id"}
            {"id":0,"text":"storm 21 with id zero"}
            {"id":1.50,"text":1E+3,"lang":false}
            {"id":-0,"text":true,"timestamp_ms":"-5"}
            {"id":"","text":"{\"a\":1}","timestamp_ms":"16800480000000"}
            {"id":{"a":1},"text":["joy"],"user":"joy","timestamp_ms":"1680048000000\n"}
            {"id":123456789012345678901234567890123456789012,"user":[{"id":1}]}
            {"id":2,"id":3,"text":"fear","text":"ferry joy","user":{"id":1},"user":{"name":"x"}}
            {"id":4,"id":null,"text":"ferry 🙂 é\/\\","ID":5,"end":true}
            {"id":"7:","text":":colon:","timestamp_ms":1680048000000,"user":{"id":"a","id":"b"}}
            { "id" : 8 , "a.b" : 1 , "a" : { "b" : 2.0 , "" : [ [ ] , [ 1 , null , "3:" , {} ] ] } }
            {"deep":{"a":{"a":{"a":[{"a":{"a":[[{"a\":":{"1":-1e-2}}]]}}]}}}}
            {"id":9,"timestamp_ms":"1680048000000","entities":{"hashtags":[1,"a",{"text":2},{}]}}
            {"id":10,"timestamp_ms":"1680048000000","entities":{"hashtags":{"text":"tide"}}}
            {"delete":{"status":{"id":[1]}}}
            {"delete":{"status":5}}
            {"limit":{"track":3,"timestamp_ms":"1680048000000"}}
        """.strip().splitlines()),
]


def text(rng):
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_TEXTS[:-1])
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))


def maybe_null(rng, value, non_null_rate=0.95):
    return value if rng.random() < non_null_rate else None


def generate_author(rng):
    """Return a nullable author ID, skewed so that one author has about a third of the rows."""
    return maybe_null(rng, 1 if rng.random() < 1 / 3 else rng.randint(2, 40))


def stored_posts(rng):
    posts = {}

    def add_post(project, id_offset, **overrides):
        is_repost = rng.random() < 0.25
        place = {
            "country_code": rng.choice(["XA", "all", None]),
            "name": rng.choice(["Oak", None]),
        }
        day = rng.choice([0, 1, 2, 4, 8, 9, 9, 9, 10, 20, 21])
        posts[project, id_offset] = {
            "post_id": FIRST_ID + id_offset,
            "project": project,
            "created_at": maybe_null(
                rng, timestamp_at(rng.randrange(0, 1440, 20)) - timedelta(28 - day)
            ),
            "lang": rng.choice(LANGUAGES),
            "text": text(rng),
            "author_id": generate_author(rng),
            "author_name": maybe_null(rng, "name"),
            "reply_to_id": maybe_null(
                rng, FIRST_ID + rng.randrange(id_offset + 2), 0.3
            ),
            "repost_of_id": maybe_null(
                rng, FIRST_ID + rng.randrange(30), is_repost * 0.9
            ),
            "repost_author_id": maybe_null(rng, rng.randint(1, 50), is_repost * 0.9),
            "hashtags": maybe_null(rng, rng.choices(HASHTAGS, k=rng.randint(0, 3))),
            "place": maybe_null(rng, place, 0.5),
            **overrides,
        }

    for _ in range(1700):
        add_post(rng.choice(PROJECTS), rng.randrange(2000))
    for id_offset, edge_case_text in enumerate(EDGE_CASE_TEXTS, 2000):
        add_post("vote", id_offset, text=edge_case_text, lang="en")
    # Add a long reply chain, a self-reply, and a cycle with a reply to one of its posts.
    parents = {n: n - 1 for n in range(3000, 3070)}
    parents |= {4000: 4000, 4001: 4002, 4002: 4003, 4003: 4001, 4004: 4001}
    for id_offset, parent_offset in parents.items():
        add_post("tide", id_offset, reply_to_id=FIRST_ID + parent_offset)
    add_post("lonely", 1, text="joy", author_id=None)
    add_post("silent", 1, text=None, author_id=99)
    return list(posts.values())


def generate_message(rng, created_at):
    id_offset = rng.randrange(1900, 2300)
    if rng.random() < 0.05:
        return {"delete": {"status": {"id": FIRST_ID + id_offset}}}
    post = {
        "id": rng.choice([int, int, str])(FIRST_ID + id_offset),
        "text": text(rng),
        "lang": rng.choice(LANGUAGES),
        "extended_tweet": maybe_null(rng, {"full_text": text(rng)}, 0.2),
        "user": {"id": generate_author(rng), "screen_name": "name"},
        "timestamp_ms": str(to_epoch_millis(created_at)),
        "in_reply_to_status_id": maybe_null(
            rng, FIRST_ID + id_offset - rng.randrange(4), 0.6
        ),
        "entities": {"hashtags": [{"text": tag} for tag in rng.choices(HASHTAGS, k=2)]},
    }
    return {name: value for name, value in post.items() if rng.random() < 0.97}


def generate_payloads(rng, count):
    """Return (arrival time, payload) pairs sorted by arrival time.

    Timestamps use fixed intervals to produce ties and exact boundary values.
    """
    arrivals = [
        (timestamp_at(rng.randrange(0, 600, 10)), payload)
        for payload in EDGE_CASE_PAYLOADS
    ]
    for _ in range(count):
        minute = rng.randrange(0, 600, 10)
        delay = rng.choice([0, 0, 0, 10, 30, 60, 120, -120, 130, -130, 3000])
        line = json.dumps(
            generate_message(rng, timestamp_at(minute - delay)),
            ensure_ascii=rng.random() < 0.5,
        )
        arrived_at = timestamp_at(minute) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1])
        )
        arrivals.append((arrived_at, f"{line}\r\n".encode()))
    return sorted(arrivals, key=lambda arrival: arrival[0])


def broker_records(rng):
    topics = [f"tweets_{name}" for name in [*PROJECTS, *PROJECTS, ""]] + [
        "other",
        "tweetsXtide",
    ]
    records = []
    for offset, (arrived_at, payload) in enumerate(generate_payloads(rng, 900)):
        topic = "tweets_tide" if payload in EDGE_CASE_PAYLOADS else rng.choice(topics)
        records.append((topic, rng.randrange(3), offset, arrived_at, payload))
    records += [
        ("other", 7, 5, timestamp_at(0), b"\xff"),
        ("other", 8, 5, timestamp_at(0), None),
    ]
    return records + rng.choices(records, k=90)


def provider_feed(rng):
    return [
        (
            3 * i,
            timestamp_at(rng.randrange(20)),
            None if line is None else line.decode(errors="replace"),
        )
        for i, (_, line) in enumerate(generate_payloads(rng, 400))
    ]


def csv_record(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(cells)
    return buffer.getvalue()[:-1]


def landing_records(rng):
    def generate_key():
        return rng.choice(
            ["", "007", "7", " 7", "NA", *map(str, range(FIRST_ID + 1990, end_id))]
        )

    def generate_ragged_rows(count, *extra_cells):
        rows = (
            [generate_key(), text(rng), *extra_cells, "surplus"] for _ in range(count)
        )
        return [
            csv_record(row[: rng.choice([0, 1, -1, -1, -1, -1, None])]) for row in rows
        ]

    def generate_topic_csv_rows(count):
        return [
            csv_record([n, generate_key(), generate_key(), text(rng), "NA", ""])
            for n in range(count)
        ]

    end_id = FIRST_ID + 2020
    typed_rows = [
        "id,text,int,big,double,bool,date,time,bad_date,blank,suffix,mixed,ID",
        "1,joy,+2147483647,2147483648,1.45E+18,TRUE,2023-01-31,2023-01-31,2023-02-30,,5f,1,x",
        '2,fear,-5,1,.5,false,,2023-01-31 23:59:59,2023-02-01,"",5d,true,y',
    ]
    english_rows = [
        csv_record([FIRST_ID + 4 * n, text(rng), rng.choice(LANGUAGES)])
        for n in range(75)
    ]
    topic_header = '"",X,tweetid,tweet_text,topic,topic_weight'
    json_lines = [p.decode(errors="replace") for p in EDGE_CASE_PAYLOADS[1:]]
    xml_rows = [
        "<row><id> 1 </id><a.b>joy &amp; &lt;fear&gt;\n&#233;</a.b></row>",
        '<row kind="x"><id/><a.b lang="en"> null </a.b><more>1</more></row>',
        "<row><other>3</other></row>",
        "<row><ID>4</ID><A.B>other case</A.B><user><id>5</id></user></row>",
    ]
    files = {
        ("up/tide", "z empty.csv", -50): [""],
        ("up/tide", "y+1%.csv", -40): [
            "",
            "Post ID,full.text,note",
            *generate_ragged_rows(40, "n"),
        ],
        ("up/tide", "b.csv", 300): [
            "POST ID,FULL.TEXT,NOTE",
            *generate_ragged_rows(40, "n"),
            " ",
            '""',
        ],
        ("up/tide", "a.csv", 300): [
            "Post ID,full.text,note,added",
            *generate_ragged_rows(40, "n", "a"),
        ],
        ("up/tide", "c.csv", 400): ['"Post ID",full.text,note'],
        ("up/tide", "d.csv.tmp", -90): ["id,text", "1,half an upload"],
        ("up/typed", "first[1].csv", 0): typed_rows,
        ("up/typed", "later.csv", 1): [
            typed_rows[0],
            "1,love,x,x,x,x,x,x,x,x,x,x,x\n3,calm",
        ],
        ("up/topics", "2.csv", 0): [topic_header, *generate_topic_csv_rows(30)],
        ("up/topics", "1.csv", 5): [topic_header[2:], *generate_topic_csv_rows(30)],
        ("up/typed", "ends.csv", 2): [
            "id,text\r",
            "5,joy",
            "6,fear\r",
            "7,hope,3000000000,NA",
        ],
        ("up/topics", "3.csv", 9): [
            topic_header,
            "0,a,1,joy,3.0,1e-1",
            "1,b,1,fear,03,2",
        ],
        ("up/english", "e.csv", 0): ["id,text,tweet_language", *english_rows],
        ("up/bare", "header.csv", 0): ["id,text"],
        ("up/blank", "blank.csv", 0): ["", ""],
        ("unused", "u.csv", 0): ['"a,""b""",', "1,2"],
        ("up/mixed", "lines.json", 0): json_lines,
        ("up/mixed", "rows.xml", 0): ["<rows>", *xml_rows, xml_rows[0], "</rows>"],
    }
    return [
        (folder, name, timestamp_at(minute - (i > 0)), 2 * i, record)
        for (folder, name, minute), records in files.items()
        for i, record in enumerate(records)
    ]


def project_configs(rng):
    online = ["streaming_service", "online_loader", "online_classifier"]
    classifier = ["offline_classifier"]
    loader = ["topic_loader"]
    mapping = '{"id": "Post ID", "text": "full.text"}'
    configs = [
        (
            "tide",
            "files",
            "CSV",
            "up/tide",
            mapping,
            classifier * 2,
            "Ferry, storm-21,, FERRY",
            online,
        ),
        (
            "vote",
            "AWS",
            "CSV",
            "up/topics",
            '{"id": "X", "text": "tweet_text"}',
            loader + classifier,
        )
        + ("queue market , ferry,#İstanbul", online[::-1]),
        (
            "all",
            "GCP",
            "CSV",
            "up/typed",
            "{unreadable",
            classifier + loader,
            "ΟΔΟΣ",
            online[1:],
        ),
        (
            "007",
            "files",
            "CSV",
            "up/typed",
            '{"id": null}',
            classifier,
            "lantern",
            online[:2],
        ),
        (
            "Zug/é x=1",
            None,
            None,
            None,
            None,
            classifier,
            "東京, bridge",
            [*online, None, *loader],
        ),
        (
            "wrong_case",
            "files",
            "CSV",
            "up/tide",
            mapping.lower(),
            classifier,
            None,
            None,
        ),
        ("bare", "files", "CSV", "up/bare", None, classifier, " , !!", online),
        ("blank", "files", "CSV", "up/blank", "[]", classifier + ["digest"], "", []),
        ("no_files", "files", "CSV", "up/nothing", "{}", classifier, None, online[:1]),
        ("json", "AWS", "JSON", "up/mixed", None, classifier, None, None),
        ("xml", "files", "XML", "up/mixed", '{"text": "a.b"}', [], None, None),
        ("no_xml", "files", "XML", "up/bare", None, None, None, None),
        ("no_json", "files", "JSON", "up/nothing", None, None, None, None),
        ("english", "files", "CSV", "up/english", None, classifier, None, None),
        ("English", "files", "CSV", "up/english", None, classifier, None, None),
        ("untyped", "files", None, "up/topics", None, loader, None, None),
    ]
    return [(*config, timestamp_at(0)) for config in configs]


def track_uploads(rng):
    return [
        (5, "tide", timestamp_at(1), "Harbour, ticket  RAIN"),
        (4, "tide", timestamp_at(2), " harbour,ferry,,market"),
        (3, "tide", timestamp_at(2), "Market!"),
        (6, "bare", timestamp_at(1), "joy"),
        (7, "vote", timestamp_at(1), None),
        (8, "json", timestamp_at(1), "joy"),
        (9, "unknown", timestamp_at(1), "joy"),
    ]


def archive_rows(rng):
    timestamps = [
        "2021-05-06 07:08",
        "2022-03-13 02:30",
        "2020-02-29 23:59",
        "1582-10-10 00:00",
    ]
    timestamps += [
        "2021-02-29 00:00",
        "2021-05-06 24:00",
        "2021-5-6 7:08",
        "2021-05-06 07:08\n",
        "",
    ]
    likes = [
        "0",
        "3",
        "41",
        "007",
        "999999999",
        "1000000000",
        "NA",
        "-1",
        "٣",
        "",
        None,
    ]
    ids = ["", None, "1.45E+18", *map(str, range(FIRST_ID, FIRST_ID + 150))]
    rows = [
        (
            rng.choice(ids),
            "1",
            rng.choice(["", None, "NA"]),
            rng.choice(LANGUAGES),
            text(rng),
        )
        + (
            rng.choice(timestamps),
            rng.choice(["true", "false", "TRUE", None]),
            rng.choice(likes),
            "0",
        )
        for _ in range(250)
    ]
    rows += [tuple(cell or None for cell in row) for row in rows[:40]]
    return [(3 * i - 20, *row) for i, row in enumerate(rows)]


def topic_rows(rng):
    def generate_row(i):
        topic = rng.randint(1, 4)
        weight = rng.choice(
            [rng.random(), rng.random(), 0.0, float("nan"), float("inf"), None]
        )
        return (
            2 * i,
            maybe_null(rng, rng.randrange(-20, 400)),
            maybe_null(rng, FIRST_ID + rng.randrange(500)),
            maybe_null(rng, f"{text(rng)} theme{topic} motif{topic}"),
            maybe_null(rng, topic),
            weight,
        )

    null_weight_row = (1001, 1001, None, "joy", 9, None)
    empty_text_row = (1002, 1005, None, "", 1, 0.5)
    return [*map(generate_row, range(400)), null_weight_row, empty_text_row]


def documents(rng):
    texts = [*EDGE_CASE_TEXTS, *(text(rng) for _ in range(30))]
    return [
        (n, body, rng.choice(LANGUAGES), maybe_null(rng, "web"))
        for n, body in enumerate(texts)
    ]


def lexicon_entries(rng):
    entries = [
        (word, emotion, 1 if emotion in word_emotions.split() else maybe_null(rng, 0))
        for word, word_emotions in LEXICON.items()
        for emotion in EMOTIONS
        if emotion in word_emotions.split() or rng.random() < 0.9
    ]
    return entries + [
        ("joy", "Joy", 1),
        ("lantern", "awe", 1),
        ("ticket", "anticipation", 2),
    ]


def lexicon_edits(rng):
    return [
        (2, "joy", "trust", 1),
        (1, "joy", "trust", 0),
        (-3, "love", "trust", None),
        (4, "ferri", "fear", 1),
        (5, "fear", "fear", 1),
        (6, "calm", "Fear", 1),
        (7, "null", "joy", 1),
        (8, None, "joy", 1),
        (9, "day", None, 1),
    ]


def write(output_dir):
    """Write all tables to ``output_dir``, randomizing the row order of the generated ones."""
    write_table(output_dir, "stop_words", [(word,) for word in STOP_WORDS])
    write_table(output_dir, "lemma_forms", LEMMA_FORMS)
    for build_rows in (
        stored_posts,
        broker_records,
        provider_feed,
        landing_records,
        project_configs,
        track_uploads,
        archive_rows,
        topic_rows,
        documents,
        lexicon_entries,
        lexicon_edits,
    ):
        rng = random.Random(build_rows.__name__)
        rows = build_rows(rng)
        rng.shuffle(rows)
        write_table(output_dir, build_rows.__name__, rows)

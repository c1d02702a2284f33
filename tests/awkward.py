"""A small dataset with far more edge cases than real traffic.

All data is synthetic, including the malformed payloads. Values are drawn from small pools so that
ties, duplicates, nulls and boundary timestamps often coincide. The data is also skewed: one user,
one word and one sentence each account for about a third of the rows.
"""

import json
import random
from datetime import timedelta

from tests.support import parse_utc, make_event, make_message, to_epoch_millis

# "～" sorts before "𠮷" by code point, but after it in UTF-16.
USER_IDS = ["hot"] * 5 + ["anonymous", "", "u1", "U1", "u2", "～", "𠮷", "7", None]
LEMMAS = ["猫"] * 7 + [
    "食べる",
    "高い",
    "",
    " ",
    "～",
    "𠮷",
    "a",
    "A",
    "ａ",
    "a b+'(!)~*",
    'q"\\,',
    None,
]
CONJUGATION_CHAINS = [
    "",
    "",
    "past",
    "past",
    "negative · past",
    "past · past",
    " · polite",
    "polite ",
    None,
]
POS_TAGS = [
    ("名詞", "noun"),
    ("動詞", "verb"),
    ("形容詞", "adjective"),
    ("補助記号", "symbol"),
]
POS_TAGS += [("助詞", "particle"), ("", ""), (None, None)]
SURFACES = [
    "猫",
    "食べた",
    "食べない",
    "高く",
    "。",
    " ",
    "\u3000",
    "\ufeff\t",
    "\x85",
    "",
    None,
]
FORMS = ["命令形", "終止形-一般", "語幹", "", None]
URLS = [
    "https://A.example/x",
    "HTTP://a.example:80",
    "http://É.example?q",
    "https://",
    "ftp://b",
]
URLS += [" http://c.example", "", None]
TEXT_FRAGMENTS = [
    "猫",
    "食べ",
    "られ",
    "なかっ",
    "た",
    "て",
    "で",
    "高",
    "さ",
    "。",
    "𠮷",
    "x",
    "(*",
    "猫舌",
]
TEXT_FRAGMENTS += [" ", "\u3000", "\n"]
RAW_TEXTS = [
    None,
    "",
    " \t\x7f",
    "hello\b \fworld",
    "ｶﾀｶﾅ",
    "𠮷",
    "\u3000",
    "\xa0",
    '"\\/',
]
BASE_TIMESTAMPS = [
    parse_utc(day)
    for day in ("2024-02-01", "2024-02-05", "2024-03-31T01:00", "2024-04-01")
]
BASE_TIMESTAMPS += [
    parse_utc(day)
    for day in ("2024-02-12", "2024-03-31T22:00", "2024-05-01", "1969-12-31")
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 30, 45, 60, 90, 125, -30, -720)
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "12",
    1.5,
    10**15,
    -(10**15),
    to_epoch_millis("0001-01-01"),
    to_epoch_millis("9999-12-31"),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "no route to host",
    '{"id": "c1"} and more',
    "{'id': 1}",
]

LEXICON = [
    ("猫", "猫", "ネコ", "名詞", "*", "*", 500),
    ("猫", "描く", None, "動詞", "五段", "語幹", 500),
    ("猫舌", "*", "", "名詞", None, None, 2500),
    ("食べ", "食べる", "タベ", "動詞", "下一段", "未然形-一般", 700),
    ("べられ", "", "ベラレ", None, "*", "*", 100),
    ("られ", "られる", "ラレ", "助動詞", "助動詞-レル", "未然形-一般", 300),
    ("なかっ", "ない", "ナカッ", "助動詞", "助動詞-ナイ", "連用形-促音便", 300),
    ("た", "た", "タ", "助動詞", "助動詞-タ", "終止形-一般", 300),
    ("た", "田", "タ", "名詞", "*", "*", 400),
    ("たて", "縦", "タテ", "名詞", "*", "*", 600),
    ("て", "て", "テ", "助詞", "*", "*", 300),
    ("で", "で", "*", "助詞", "*", "", 300),
    ("高", "高い", "タカ", "形容詞", "形容詞", "語幹", 800),
    ("さ", "さ", "サ", "接尾辞", "*", "*", -200),
    ("。", "。", "*", "補助記号", "*", "*", 0),
    ("(*", None, None, "*", None, None, 900),
    ("𠮷x", "𠮷", "ヨシ", "固有", "*", "*", 900),
    ("", "empty", "*", "名詞", "*", "*", -9000),
    ("猫 猫", "spaced", "*", "名詞", "*", "*", -9000),
]
CONNECTION_COSTS = [
    ("BOS", "名詞", -100),
    ("動詞", "助動詞", -400),
    ("名詞", "助動詞", 300),
    ("動詞", "EOS", 900),
]
CONNECTION_COSTS += [
    ("名詞", "名詞", 100),
    ("助動詞", "助詞", 0),
    ("BOS", "EOS", 7),
    ("*", "名詞", -50),
]
ENTRY_FIELDS = ("surface", "lemma", "kana", "pos1", "ctype", "cform", "word_cost")


def make_lexicon_rows() -> list[dict]:
    return [
        dict(zip(ENTRY_FIELDS, entry), entry_id=90 - i)
        for i, entry in enumerate(LEXICON)
    ]


def make_connection_cost_rows() -> list[dict]:
    return [
        dict(zip(("left_pos", "right_pos", "link_cost"), entry))
        for entry in CONNECTION_COSTS
    ]


class EdgeCaseGenerator(random.Random):
    """Generates random rows that exercise edge cases."""

    def tables(self) -> dict[str, list[dict]]:
        self.sent_texts = []
        taps = [self.tap(i) for i in range(150)]
        morphemes = [row for i in range(25) for row in self.tagged_sentence(i)]
        events = [
            self.choice([self.check_event, self.sentence_event])() for _ in range(400)
        ]
        checks = [
            self.check(id=f"c{i}", ts=self.maybe(self.time())) for i in range(500)
        ]
        new_user_check = self.check(
            id="first", user_id="newcomer", lemma="猫", ts=parse_utc("2024-04-01")
        )
        tables = {
            "word_checks": [*checks, new_user_check],
            "sentence_results": [self.result(f"s{i}") for i in range(40)],
            "event_feed": [make_event(*row) for row in self.arrivals(events)],
            "check_log": self.log([self.check_event() for _ in range(400)], "lemma"),
            "sentence_log": self.log([self.sentence_event() for _ in range(80)], "id"),
            "result_log": self.log(
                [self.result(self.sentence_id()) for _ in range(120)], "id"
            ),
            "rec_log": self.log([self.word_list() for _ in range(60)], "user_id"),
            "token_taps": taps + taps[:20],
            "panel_requests": [self.request(i) for i in range(120)],
            "tagged_morphemes": self.sample(morphemes, len(morphemes)) + morphemes[:30],
            "lexicon": make_lexicon_rows(),
            "pos_links": make_connection_cost_rows(),
        }
        replies = [self.reply(i, self.choice(self.sent_texts)) for i in range(600)]
        return tables | {"tagger_replies": replies}

    def maybe(self, value):
        return value if self.random() < 0.92 else None

    def time(self):
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1, 1000, -1000]))
        return self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS) + jitter

    def text(self) -> str:
        return "".join(
            self.choices(TEXT_FRAGMENTS, k=self.choice([1, 2, 3, 6, 12, 40]))
        )

    def sentence_id(self) -> str | None:
        return self.maybe(
            self.choice(["s1", f"s{self.randrange(8)}", f"s{self.randrange(60)}"])
        )

    def token(self) -> dict:
        pos, pos_en = self.choice(POS_TAGS)
        return {
            "surface": self.choice(SURFACES),
            "lemma": self.choice(LEMMAS),
            "reading": self.choice(["ネコ", "タベタ", "", "two\r\nlines", None]),
            "pos": pos,
            "pos_en": pos_en,
            "ctype": self.choice(["五段", None]),
            "cform": self.choice(FORMS),
            "conjugation": self.choice(CONJUGATION_CHAINS),
        }

    def check(self, **overrides) -> dict:
        context = {"sentence_id": self.sentence_id(), "url": self.choice(URLS)}
        return self.token() | context | {"user_id": self.choice(USER_IDS)} | overrides

    def client_time(self):
        return self.choice([to_epoch_millis(self.time())] * 18 + EDGE_CASE_TIMESTAMPS)

    def check_event(self) -> dict:
        click_id = self.choice(
            ["c1", f"c{self.randrange(450, 650)}", f"c{self.randrange(700)}", 7]
        )
        event_type = self.choice(
            ["word_check"] * 12 + ["WORD_CHECK", "word_checks", None]
        )
        return self.check(
            event_type=event_type, id=self.maybe(click_id), ts=self.client_time()
        )

    def sentence_event(self) -> dict:
        sentence = {
            "id": self.sentence_id(),
            "text": self.choice([self.text(), self.text(), self.choice(RAW_TEXTS)]),
            "url": self.choice(URLS),
            "title": self.maybe("題"),
            "ts": self.client_time(),
            **self.choice(
                [{}, {"status": "forged", "reason": "forged", "tab": {"n": [1]}}]
            ),
        }
        self.sent_texts.append(sentence["text"] or "")
        return sentence

    def reply(self, index: int, text: str) -> dict:
        morphemes = self.choices(
            [*make_lexicon_rows(), {"lemma": "猫"}, None], k=self.randrange(7)
        )
        error = self.choice([None] * 8 + ["", "timed out"])
        return {
            "reply_id": -index,
            "text": text,
            "morphemes": self.maybe(morphemes),
            "error": error,
        }

    def result(self, sentence_id: str | None) -> dict:
        tokens = self.maybe(
            [self.maybe(self.token()) for _ in range(self.choice([0, 2, 5, 5, 9]))]
        )
        return {
            "id": sentence_id,
            "text": self.maybe(self.choice([self.text(), "猫", "～", "𠮷"])),
            "url": self.choice(URLS),
            "title": self.choice(["題", None]),
            "ts": self.maybe(to_epoch_millis(self.time())),
            "status": self.choice(["analyzed"] * 5 + ["rejected", "Analyzed"]),
            "reason": self.choice(["no_japanese", "too_long", None]),
            "token_count": self.maybe(len(tokens or [])),
            "tokens": tokens,
        }

    def word_list(self) -> dict:
        scores = [0.3, 0.3, 2.0, 0.0, -1.26, 1e-4, 3e9, None]
        entries = [
            {"lemma": self.choice(LEMMAS), "score": self.choice(scores)}
            for _ in range(6)
        ]
        entries[self.randrange(6)] = self.choice([None, {}, {"lemma": 5, "score": 1}])
        user_id = self.choice(USER_IDS[:-3] + [None])
        return {"user_id": user_id, "recs": self.maybe(entries[: self.randrange(7)])}

    def tap(self, index: int) -> dict:
        return {
            "id": f"t{index}",
            "sentence_id": self.sentence_id(),
            "token_index": self.maybe(
                self.choice([-1, 0, 0, 1, 2, 4, 8, 9, 2**31 - 1])
            ),
            "user_id": self.choice(USER_IDS),
            "ts": self.maybe(to_epoch_millis(self.time())),
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "kind": self.choice(["result", "recs", "recs", "Result"]),
            "lookup_id": self.choice([self.sentence_id(), self.choice(USER_IDS)]),
            "requested_at": self.time(),
        }

    def tagged_sentence(self, sentence_index: int) -> list[dict]:
        index_bound = self.choice([30, 100_000, 2**31 - 1])
        surface_only_entries = [
            {"surface": surface} for surface in ("*", "鰯", " ", "食")
        ]
        morph_indexes = self.sample(
            range(-index_bound, index_bound), self.choice([1, 4, 12, 40])
        )
        return [
            self.choice(make_lexicon_rows() + surface_only_entries)
            | {"sentence_id": f"m{sentence_index}", "morph_index": index}
            for index in morph_indexes
        ]

    def arrivals(self, records: list[dict]) -> list[tuple]:
        """Return (offset, payload, arrival time) per record, with uncorrelated offsets and times."""
        offsets = self.sample(range(-50, 1000), len(records))
        arrivals = []
        for offset, record in zip(offsets, records):
            payload = json.dumps(record, ensure_ascii=self.random() < 0.5)
            if self.random() < 0.1:
                payload = self.choice(
                    [
                        self.choice(MALFORMED_PAYLOADS),
                        payload[: self.randrange(len(payload))],
                    ]
                )
            arrivals.append((offset**5, payload, max(self.time(), BASE_TIMESTAMPS[0])))
        return arrivals

    def log(self, records: list[dict], key_field: str) -> list[dict]:
        return [
            make_message(
                offset,
                payload,
                self.choice([record[key_field]] * 8 + ["other", None]),
                arrival_time,
            )
            for (offset, payload, arrival_time), record in zip(
                self.arrivals(records), records
            )
        ]

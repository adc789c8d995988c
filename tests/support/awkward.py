"""Generate small edge-case tables with skewed keys, ties, nulls and corrupt data.

All data, including the corrupted files and lines, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from forgelens import tables
from tests.support import builders
from tests.support.frames import write_table

LOGINS = [
    "",
    "Ana",
    "ana",
    "o'neil",
    "Ärger",
    "🧭",
    "￮",
    "0x1",
    "true",
    "ci[bot]",
    "RENOVATE",
]
LOGINS += [f"dev{i}" for i in range(25)]
TYPES = ["PushEvent", "PullRequestEvent", "WatchEvent", "ForkEvent"] * 3 + [
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "ReleaseEvent",
    "PullRequestReviewEvent",
    "MirrorSyncEvent",
    "watchevent",
    "",
]
NON_OBJECT_VALUES = [None, "", "text", 0, 3, 0.0, True, False, [], [1], {}]


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def hot(self, hot_key, other_keys):
        return (
            hot_key if self.random.random() < 1 / 3 else self.random.choice(other_keys)
        )

    def mostly(self, value):
        return value if self.random.random() < 0.9 else self.pick(*NON_OBJECT_VALUES)

    def login(self):
        return self.hot("dev0", LOGINS)

    def repo(self) -> dict:
        repo_id = self.hot(1, range(2, 40))
        return {
            "repo_id": repo_id,
            "repo_name": self.hot(f"org/R{repo_id % 5}", ["org/r"] * 9),
        }

    def time(self):
        """Return a low-cardinality timestamp.

        Gaps include 30 minutes and two days, with up to one microsecond of jitter.
        """
        days = self.pick(-1, 0, 0, 1, 2, 4, 7)
        minutes = self.pick(0, 30, 60, 61, 1439)
        return builders.at(
            days=days, minutes=minutes, microseconds=self.pick(0, 0, 0, 1, -1)
        )

    def payload(self) -> dict:
        """Return a random payload that may contain fields from any event type."""
        author = {
            "name": self.pick("Ana", "", None),
            "email": self.pick("a@example.org", None),
        }
        commits = [
            self.mostly(
                {"sha": self.pick("a", "b", "", None), "author": self.mostly(author)}
            )
            for _ in range(self.random.randrange(4))
        ]
        language = self.pick("Go", "C", "", None)
        base_repo = {"id": self.pick(0, 5, 2**63, "n/a"), "language": language}
        pull_request = {
            "number": self.pick(1, 2, 2**31, "n/a", None),
            "user": self.mostly({"login": self.login()}),
            "merged": self.pick(True, True, "false", *NON_OBJECT_VALUES[:4]),
            "base": self.mostly({"repo": self.mostly(base_repo)}),
        }
        fields = {
            "action": self.pick(
                "opened", "closed", "closed", "published", "Closed", None
            ),
            "commits": self.mostly(commits),
            "forced": self.pick(*NON_OBJECT_VALUES),
            "size": self.pick(1, 1.5, "2", 2**63),
            "pull_request": self.mostly(pull_request),
            "forkee": self.mostly({"id": self.pick(0, 9, 2**63, "n/a")}),
            "issue": self.mostly({"number": self.pick(1, 1, 2, "1", 1.5)}),
            "release": self.mostly({"tag_name": self.pick("v1", "v2", 3)}),
            "review": self.mostly(
                {"state": self.pick("approved", "APPROVED", "commented", 1)}
            ),
            self.pick("a.b c", "Action", "é"): self.pick(*NON_OBJECT_VALUES),
        }
        return {
            key: value for key, value in fields.items() if self.random.random() < 0.9
        }

    def payload_text(self) -> str:
        text = json.dumps(self.payload())
        return (
            text
            if self.random.random() < 0.95
            else self.pick("", "[1]", "null", text[:-1])
        )

    def event_id(self) -> str:
        return str(self.hot(2000, range(1100, 1500)))

    def line(self) -> str:
        repo_id, repo_name = self.repo().values()
        event = builders.make_envelope(
            self.event_id(),
            self.pick(*TYPES),
            self.payload(),
            self.login(),
            created_at=self.time().isoformat(),
            repo={"id": self.pick(repo_id, str(repo_id)), "name": repo_name},
        )
        if self.random.random() < 0.25:
            target = self.pick(event, event, event["actor"], event["repo"])
            target[key := self.pick(*target, "url")] = self.pick(
                *NON_OBJECT_VALUES, "{}"
            )
            if self.random.random() < 0.3:
                del target[key]
        text = json.dumps(event, ensure_ascii=self.pick(True, False))
        return (
            text
            if self.random.random() < 0.9
            else self.pick("", f" {text}\r", text[:-1], "[1]")
        )

    def body(self) -> bytes | None:
        complete = builders.gzip_lines(
            *(self.line() for _ in range(self.random.randrange(12)))
        )
        truncated = complete[: self.random.randrange(len(complete))]
        bad_checksum = complete[:-8] + bytes([complete[-8] ^ 1]) + complete[-7:]
        corrupted = (
            truncated,
            complete + truncated,
            complete[:-1],
            bad_checksum,
            complete + b"\0",
            b"<html>",
            None,
        )
        return self.pick(complete, complete + complete, complete, self.pick(*corrupted))

    def fetches(self) -> list[dict]:
        rows = [
            builders.make_fetch(
                fetch_id,
                self.pick(-1, 144, *range(6)),
                self.body(),
                self.hot(1, [2, 3]),
            )
            for fetch_id in range(90)
        ]
        for row in rows[::6]:
            row["http_status"] = self.pick(404, 503, 500)
        for row in rows[1::9]:
            row["filename"] = self.pick(
                "2024-01-15-03.json.gz", "2024-01-15-24.json.gz", "index"
            )
        return rows

    def manifest(self) -> list[dict]:
        return [
            {
                **builders.make_fetch(0, hour, None, feed_id),
                "sim_hour": builders.at(hours=hour),
                "ingested_at": builders.at(hours=hour + 1),
                "event_count": 1,
                "status": (
                    "done"
                    if feed_id == 5
                    else self.pick("done", "done", "corrupt", "DONE")
                ),
            }
            for feed_id, hours in (
                (1, range(-1, 4)),
                (2, (0, 2, 7)),
                (4, (1,)),
                (5, range(146)),
            )
            for hour in hours
        ]

    def feed_lines(self) -> list[dict]:
        rows = [
            {
                "line_id": n,
                "source_hour": builders.at(hours=n // 100),
                "line": self.line(),
            }
            for n in range(500)
        ]
        return rows + rows[::10]

    def raw_events(self) -> list[dict]:
        rows = [
            builders.make_raw_event(
                i,
                self.event_id(),
                self.pick(*TYPES),
                self.payload_text(),
                source_hour=builders.at(hours=i // 10),
                created_at=self.time(),
                actor_login=self.login(),
                **self.repo(),
            )
            for i in range(700)
        ]
        return rows + rows[::10]

    def events(self) -> list[dict]:
        return [
            builders.make_event(
                self.pick(*TYPES),
                event_id=str(i),
                created_at=self.time(),
                actor_login=self.login(),
                is_bot=self.random.random() < 0.1,
                pr_number=self.hot(1, [2, 3, None]),
                pr_author_login=self.pick(
                    self.login(), self.login(), self.login(), None
                ),
                pr_action=self.pick(
                    "opened", "closed", "closed", "reopened", "Opened", None
                ),
                pr_merged=self.pick(True, True, False, None),
                pr_language=self.pick("Go", "go", "C", "Zig", "", None),
                fork_forkee_repo_id=self.pick(None, *range(2, 45)),
                raw_payload=self.payload_text(),
                **self.repo(),
            )
            for i in range(1200)
        ]

    def commits(self) -> list[dict]:
        edge_case_names = ["", " ", None, " Ana", "ana"]
        edge_case_emails = ["", None, " A1@example.org"]
        valid_emails = [f"a{n}@example.org" for n in range(400)]
        return [
            builders.make_commit(
                commit_id=commit_id,
                event_id=str(self.hot(1100, range(900, 1300))),
                pusher_login=self.login(),
                author_name=self.hot(
                    "Ana", [*edge_case_names, *(f"Dev {n}" for n in range(60))]
                ),
                author_email=self.hot(self.pick(*edge_case_emails), valid_emails),
                sha=self.hot("a", [None] * 20 + [str(n) for n in range(100)]),
                forced=self.random.random() < 0.2,
                pushed_at=self.time(),
                **self.repo(),
            )
            for commit_id in range(400)
        ]

    def contributions(self) -> list[dict]:
        kinds = ("pr_author", "commit_author")
        return [
            builders.make_contribution(
                self.login(),
                kind=self.pick(*kinds),
                first_contributed=self.time(),
                **self.repo(),
            )
            for _ in range(600)
        ]

    def funnel(self) -> list[dict]:
        mixed_events = [
            builders.make_funnel_event(
                self.login(), self.pick(*TYPES[1:4]), self.time(), **self.repo()
            )
            for _ in range(1500)
        ]
        for row in mixed_events[::4]:
            row["pr_action"] = self.pick("opened", "closed", None)
        hot_repo_stars = [
            builders.make_funnel_event(
                self.login(), "WatchEvent", self.time() - timedelta(hours=n), repo_id=1
            )
            for n in range(560)
        ]
        return mixed_events + hot_repo_stars


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseGenerator(seed)
    for table, rows in {
        tables.FILE_FETCHES: generator.fetches(),
        tables.MANIFEST: generator.manifest(),
        tables.FEED_LINES: generator.feed_lines(),
        tables.RAW_EVENTS: generator.raw_events(),
        tables.EVENTS: generator.events(),
        tables.COMMITS: generator.commits(),
        tables.CONTRIBUTIONS: _deduplicate_by_key(
            generator.contributions(), tables.CONTRIBUTIONS
        ),
        tables.FUNNEL: _deduplicate_by_key(generator.funnel(), tables.FUNNEL),
    }.items():
        generator.random.shuffle(rows)
        write_table(output_dir, table, rows)
    labels = ["staged", "Genuine ", "unsure", "", None]
    reviews = [
        (n, generator.login(), generator.time(), generator.random.choice(labels))
        for n in range(80)
    ]
    write_table(output_dir, tables.ACCOUNT_REVIEWS, reviews)
    write_table(output_dir, tables.SCREENED_EVENTS, generator.events())
    write_table(output_dir, tables.SCREENED_COMMITS, generator.commits())


def _deduplicate_by_key(rows: list[dict], table) -> list[dict]:
    return list({tuple(row[name] for name in table.key): row for row in rows}.values())

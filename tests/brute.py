"""Brute-force Python statements of the envelope, detail and landed-file rules.

These read the delivered rows into Python and apply each rule record by
record with the standard json and csv modules. They are slow and
single-process on purpose: an independent way to state the expected result
of the Spark jobs on small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

ENTRY = [
    "rnum", "rank", "rankInten", "rankOldAndNew", "movieCd", "movieNm", "openDt", "salesAmt", "salesShare",
    "salesInten", "salesChange", "salesAcc", "audiCnt", "audiInten", "audiChange", "audiAcc", "scrnCnt", "showCnt",
]
INT_FIELDS = {"rnum", "rank", "rankInten", "audiCnt", "audiInten", "scrnCnt", "showCnt"}
LONG_FIELDS = {"salesAmt", "salesInten", "salesAcc", "audiAcc"}
DEC_FIELDS = {"salesShare", "salesChange", "audiChange"}
WS = " \t\n\r\f\v"


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def chart_list(doc, chart):
    if not isinstance(doc, dict):
        return None, None
    bor = doc.get("boxOfficeResult")
    if not isinstance(bor, dict):
        return None, None
    lst = bor.get("dailyBoxOfficeList" if chart == "daily" else "weeklyBoxOfficeList")
    return bor, (lst if isinstance(lst, list) else None)


def guard(r):
    doc = parse(r["body"])
    bor, lst = chart_list(doc, r["chart"])
    accepted = (
        r["status"] == 200
        and lst is not None
        and len(lst) > 0
        and (r["chart"] == "daily" or (bor.get("showRange") is not None and bor.get("yearWeekTime") is not None))
    )
    return accepted, (len(lst) if lst is not None else None)


def envelope_guard(base):
    return [(r["response_id"], r["chart"], *guard(r)) for r in rows(base, "chart_responses")]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def flatten(base, chart):
    out = []
    for r in rows(base, "chart_responses"):
        if r["chart"] != chart or r["status"] != 200:
            continue
        bor, lst = chart_list(parse(r["body"]), chart)
        if not lst:
            continue
        for i, e in enumerate(lst, 1):
            e = e if isinstance(e, dict) else {}
            fields = [_text(e.get(k)) for k in ENTRY]
            if chart == "daily":
                hdr = [_text(bor.get("boxofficeType")) or "", _text(bor.get("showRange")) or ""]
                hdr = [bor.get("boxofficeType") if bor.get("boxofficeType") is not None else "",
                       bor.get("showRange") if bor.get("showRange") is not None else ""]
                out.append((r["response_id"], r["target_dt"], i, *hdr, *fields))
            else:
                hdr = [bor.get("boxofficeType"), bor.get("showRange"), bor.get("yearWeekTime")]
                out.append((r["response_id"], r["target_dt"], r["week_mode"], i, *hdr, *fields))
    return out


def to_int(text, bits):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    v = int(re.match(r"[+-]?[0-9]+", t).group(0))
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def to_dec(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal(10) ** 16 else None


def coerce(name, text, chart="daily"):
    if name in DEC_FIELDS:
        return to_dec(text)
    if name in LONG_FIELDS or (chart == "weekly" and name in ("audiCnt", "audiInten")):
        return to_int(text, 64)
    if name in INT_FIELDS:
        return to_int(text, 32)
    return text


def _date(text, fmt, pattern):
    if text is None or not re.fullmatch(pattern, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def coerce_date(text):
    if text is None:
        return None
    t = text.strip(WS)
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y%m%d", r"\d{8}"), ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}"),
                     ("%Y.%m.%d", r"\d{4}\.\d{2}\.\d{2}")):
        d = _date(t, fmt, pat)
        if d is not None:
            return d
    return None


def latest_valid(base, chart, modes=None):
    best = {}
    for r in rows(base, "chart_responses"):
        if r["chart"] != chart or (modes is not None and r["week_mode"] not in modes):
            continue
        if not guard(r)[0]:
            continue
        k = (r["week_mode"], r["target_dt"]) if modes is not None else r["target_dt"]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def ingest_chart(base, chart, modes=None):
    out = []
    for r in latest_valid(base, chart, modes).values():
        bor, lst = chart_list(parse(r["body"]), chart)
        hdr = [bor.get("boxofficeType") or None, bor.get("showRange") or None]
        if chart == "weekly":
            hdr.append(bor.get("yearWeekTime") or None)
        vals = []
        for e in lst:
            e = e if isinstance(e, dict) else {}
            row = []
            for k in ENTRY:
                t = _text(e.get(k))
                if k == "openDt":
                    d = coerce_date(t)
                    row.append(d.isoformat() if d else None)
                elif k in ("rankOldAndNew", "movieCd", "movieNm"):
                    row.append(t or None)
                else:
                    row.append(coerce(k, t, chart))
            tail = []
            if chart == "weekly":
                sr = hdr[1] or ""
                first, sep, rest = sr.partition("~")
                s = _date(first.strip(WS), "%Y%m%d", r"\d{8}")
                e_ = _date(rest.strip(WS), "%Y%m%d", r"\d{8}") if sep else None
                tail = [s.isoformat() if s else None, e_.isoformat() if e_ else None]
            load = dt.datetime.strptime(r["target_dt"], "%Y%m%d").date()
            lead = [r["week_mode"]] if modes is not None else []
            vals.append((*lead, *hdr, *row, *tail, load))
        out.extend(vals)
    return out


def chart_keys(base):
    out = []
    for td, r in latest_valid(base, "daily").items():
        _, lst = chart_list(parse(r["body"]), "daily")
        seen = []
        for e in lst:
            c = e.get("movieCd") if isinstance(e, dict) else None
            c = _text(c)
            if c and c not in seen:
                seen.append(c)
        out.extend((td, c, i) for i, c in enumerate(seen, 1))
    return out


def accepted_detail(r):
    if r["status"] != 200:
        return False
    doc = parse(r["body"])
    info = doc.get("movieInfoResult", {}).get("movieInfo") if isinstance(doc, dict) and isinstance(doc.get("movieInfoResult"), dict) else None
    return isinstance(info, dict) and len(info) > 0


def detail_lookup(base):
    by_key = {}
    for r in rows(base, "detail_responses"):
        by_key.setdefault(r["movie_cd"], []).append(r)
    out = {}
    for k, rs in by_key.items():
        acc = [r for r in rs if accepted_detail(r)]
        if acc:
            best = max(acc, key=lambda r: (r["fetched_at"], r["response_id"]))
            out[k] = (True, best["body"])
        else:
            out[k] = (False, None)
    return out


def project(movie_cd, body):
    info = json.loads(body)["movieInfoResult"]["movieInfo"]
    scal = ["movieNm", "movieNmEn", "movieNmOg", "showTm", "prdtYear", "openDt", "prdtStatNm", "typeNm"]

    def arr(name, conv):
        if name not in info:
            return []
        v = info[name]
        if v is None:
            return None
        return [conv(x) for x in v] if isinstance(v, list) else None

    actors = info.get("actors")
    actors = [json.dumps(a, ensure_ascii=False, separators=(",", ":")) for a in actors[:10]] if isinstance(actors, list) else []
    return (
        movie_cd,
        *[_text(info.get(s)) for s in scal],
        arr("nations", lambda x: {"nationNm": x.get("nationNm")} if isinstance(x, dict) else None),
        arr("genres", lambda x: {"genreNm": x.get("genreNm")} if isinstance(x, dict) else None),
        arr("directors", lambda x: json.dumps(x, ensure_ascii=False, separators=(",", ":"))),
        actors,
    )


def cut(text, width):
    if text is None:
        return None
    b = text.encode("utf-8")
    if len(b) <= width:
        return text
    return b[:width].decode("utf-8", errors="ignore")


WIDTHS = [20, 256, 256, 256, 10, 4, 8, 50, 50]


def new_details(base, chart_table="daily_boxoffice"):
    stored = {r["movieCd"] for r in rows(base, "movie_details")}
    cands = {r["movieCd"] for r in rows(base, chart_table) if r["movieCd"]}
    lookup = detail_lookup(base)
    out = []
    for c in sorted(cands - stored):
        if c in lookup and lookup[c][0]:
            p = project(c, lookup[c][1])
            out.append(tuple(cut(v, w) for v, w in zip(p[:9], WIDTHS)) + p[9:])
    return out


def landed(base):
    """Per landed file: (file_id, records [(line_no, raw, fields)], bad [(line_no, raw)])."""
    out = []
    for f in rows(base, "landed_csv"):
        text = f["content"][1:] if f["content"].startswith("﻿") else f["content"]
        lines = text.splitlines(keepends=True)
        reader = csv.reader(iter(lines), strict=True)
        start, recs = 0, []
        while True:
            try:
                fields, err = next(reader), None
            except StopIteration:
                break
            except csv.Error as e:
                fields, err = None, str(e)
            end = reader.line_num
            if start > 0 and (fields != [] or err):
                recs.append((start + 1, "".join(lines[start:end]).rstrip("\r\n"), fields, err))
            start = end
            if err and end >= len(lines):
                break
        out.append((f, recs))
    return out


def csv_value_ok(i, v):
    kinds = ["s", "s", "i", "i", "i", "s", "s", "s", "s", "l", "d", "l", "d", "l", "i", "i", "d", "l", "i", "i", "date"]
    k = kinds[i]
    if v == "" or k == "s":
        return True
    if k in ("i", "l"):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return False
        lim = 2 ** 31 if k == "i" else 2 ** 63
        return -lim <= int(v) < lim
    if k == "d":
        return to_dec(v) is not None and v == v.strip(WS)
    return _date(v, "%Y-%m-%d", r"\d{4}-\d{2}-\d{2}") is not None


def bad_records(base):
    out = []
    for f, recs in landed(base):
        for line_no, raw, fields, err in recs:
            bad = err is not None or len(fields) != 21 or not all(csv_value_ok(i, v) for i, v in enumerate(fields))
            if bad:
                out.append((f["file_id"], f["object_key"], line_no, raw))
    return out


def first_seen(base):
    best = {}
    for td, c, pos in chart_keys(base):
        if c not in best or td < best[c][0]:
            best[c] = (td, pos)
    return [(c, td, pos) for c, (td, pos) in best.items()]


def new_first_seen(base):
    stored = {r["movieCd"] for r in rows(base, "movie_details")}
    return [r for r in first_seen(base) if r[0] not in stored]


def ingest_counts(base):
    stored = {r["movieCd"] for r in rows(base, "movie_details")}
    lookup = detail_lookup(base)
    keys = chart_keys(base)
    written = set()
    out = []
    for td in sorted({k[0] for k in keys}):
        codes = [c for t, c, _ in keys if t == td]
        new = [c for c in codes if c not in stored and c not in written]
        docs = [c for c in new if c in lookup and lookup[c][0]]
        written.update(docs)
        out.append((td, len(codes), len(new), len(docs)))
    return out


def retry_failed(base):
    stored = {r["movieCd"] for r in rows(base, "movie_details")}
    by_key = {}
    for r in rows(base, "detail_responses"):
        by_key.setdefault(r["movie_cd"], []).append(r)
    out = []
    for k, rs in by_key.items():
        if any(accepted_detail(r) for r in rs) or k in stored:
            continue
        last = max(rs, key=lambda r: (r["fetched_at"], r["response_id"]))
        out.append((k, len(rs), last["status"], last["fetched_at"]))
    return out


def missing_dates(base, start=dt.date(2016, 1, 1), end=dt.date(2025, 12, 31)):
    by_day = {}
    for r in rows(base, "chart_responses"):
        if r["chart"] == "daily":
            by_day.setdefault(r["target_dt"], []).append(r)
    out = []
    d = start
    while d <= end:
        rs = by_day.get(d.strftime("%Y%m%d"), [])
        if not any(guard(r)[0] for r in rs):
            last = max(rs, key=lambda r: (r["fetched_at"], r["response_id"]))["status"] if rs else None
            out.append((d, len(rs), last))
        d += dt.timedelta(days=1)
    return out


def chart_source(base, chart, mode=None):
    best = {}
    for r in rows(base, "chart_responses"):
        if r["chart"] != chart or (mode is not None and r["week_mode"] != mode):
            continue
        k = r["target_dt"]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    out = []
    for r in best.values():
        body = r["body"] if r["status"] == 200 else None
        lead = [r["target_dt"]] + ([mode] if mode is not None else [])
        out.append((*lead, r["status"], body, r["fetched_at"]))
    return out


def staged(base):
    out = []
    for r in chart_source(base, "daily"):
        td, status, body = r[0], r[1], r[2]
        n = 0
        if status == 200:
            _, lst = chart_list(parse(body), "daily")
            n = len(lst) if lst else 0
        out.append((dt.datetime.strptime(td, "%Y%m%d").date(), n, n > 0))
    return out


def projected(base):
    out = []
    for r in rows(base, "detail_responses"):
        if accepted_detail(r):
            out.append((r["response_id"], *project(r["movie_cd"], r["body"])))
    return out


def numeric(base):
    out = []
    for r in flatten(base, "daily"):
        vals = dict(zip(ENTRY, r[5:]))
        out.append((r[0], r[2], *[coerce(k, vals[k]) for k in ENTRY if k not in ("rankOldAndNew", "movieCd", "movieNm", "openDt")]))
    return out


def good_landed_rows(base):
    kinds = {2, 3, 4, 14, 15, 18, 19}
    out = []
    for f, recs in landed(base):
        if not recs:
            continue
        ok = all(err is None and len(fields) == 21 and all(csv_value_ok(i, v) for i, v in enumerate(fields))
                 for _, _, fields, err in recs)
        if not ok:
            continue
        for _, _, fields, _ in recs:
            vals = []
            for i, v in enumerate(fields):
                if v == "":
                    vals.append(None)
                elif i in kinds or i in (9, 11, 13, 17):
                    vals.append(int(v))
                elif i in (10, 12, 16):
                    vals.append(to_dec(v))
                elif i == 20:
                    vals.append(dt.date.fromisoformat(v))
                else:
                    vals.append(v)
            out.append((f["file_id"], *vals))
    return out


def latest_good_files(base):
    best = {}
    for f, recs in landed(base):
        if not recs:
            continue
        ok = all(err is None and len(fields) == 21 and all(csv_value_ok(i, v) for i, v in enumerate(fields))
                 for _, _, fields, err in recs)
        if ok and (f["load_dt"] not in best or (f["written_at"], f["file_id"]) > (best[f["load_dt"]]["written_at"], best[f["load_dt"]]["file_id"])):
            best[f["load_dt"]] = f
    ids = {f["file_id"]: dt.datetime.strptime(f["load_dt"], "%Y%m%d").date() for f in best.values()}
    return [r[1:-1] + (ids[r[0]],) for r in good_landed_rows(base) if r[0] in ids]


def load_date(text):
    if text is None:
        return None
    return _date(text, "%Y-%m-%d", r"\d{4}-\d{2}-\d{2}") or _date(text, "%Y%m%d", r"\d{8}")


def delivered_daily(base):
    return [tuple(list(r.values())[:-1]) + (load_date(r["load_dt"]),) for r in rows(base, "daily_boxoffice")]


def replaced(base, lo=None, hi=None):
    batch = [r for r in ingest_chart(base, "daily") if (lo is None or lo <= r[-1] <= hi)]
    dates = {r[-1] for r in batch}
    kept = [r for r in delivered_daily(base) if r[-1] not in dates]
    out = kept + batch
    if lo is not None:
        out = [r for r in out if r[-1] is not None and lo <= r[-1] <= hi]
    return out


def with_new_details(base, candidates):
    """All stored detail rows, and those of candidates that have none yet."""
    stored = {r["movieCd"] for r in rows(base, "movie_details")}
    lookup = detail_lookup(base)
    found = [shaped(c, lookup[c][1]) for c in sorted(candidates - stored) if c in lookup and lookup[c][0]]
    return [tuple(r.values()) for r in rows(base, "movie_details")] + found


def shaped(movie_cd, body):
    p = project(movie_cd, body)
    return tuple(cut(v, w) for v, w in zip(p[:9], WIDTHS)) + p[9:]


def refreshed_details(base):
    lookup = {k: v[1] for k, v in detail_lookup(base).items() if v[0]}
    stored = rows(base, "movie_details")
    return [tuple(r.values()) for r in stored if r["movieCd"] not in lookup] + [
        shaped(c, lookup[c]) for c in {r["movieCd"] for r in stored} & set(lookup)
    ]


def people(base, charted):
    """`charted` holds (movie_cd, sales_amt, audi_cnt) of the staged chart rows."""
    of_movie = {}
    for r in rows(base, "movie_details"):
        for role, column in (("director", "directors"), ("actor", "actors")):
            for element in r[column] or []:
                person = parse(element)
                name = person.get("peopleNm") if isinstance(person, dict) else None
                if isinstance(name, str) and name:
                    of_movie.setdefault(r["movieCd"], set()).add((role, name))
    found = {}
    for code, sales, admissions in charted:
        for person in of_movie.get(code, ()) if code else ():
            movies, all_sales, all_admissions = found.setdefault(person, (set(), [], []))
            movies.add(code)
            all_sales.append(sales)
            all_admissions.append(admissions)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    return [(*person, len(m), total(s), total(a)) for person, (m, s, a) in found.items()]


def field_profile(base):
    sent, entries = {}, {"daily": 0, "weekly": 0}
    for r in rows(base, "chart_responses"):
        _, lst = chart_list(parse(r["body"]), r["chart"]) if r["status"] == 200 else (None, None)
        for e in lst or []:
            entries[r["chart"]] += 1
            for k, v in e.items():
                sent.setdefault((r["chart"], k), []).append((_text(v), r["target_dt"]))
    out = []
    for chart, k in set(sent) | {(c, k) for c in entries for k in ENTRY}:
        values = sent.get((chart, k), [])
        filled = [v for v, _ in values if v is not None and v.strip(WS)]
        read = coerce_date if k == "openDt" else lambda v: coerce(k, v, chart)
        days = [d for _, d in values]
        out.append((chart, k, k in ENTRY, entries[chart], len(values), len(values) - len(filled),
                    sum(read(v) is None for v in filled), min(days, default=None), max(days, default=None)))
    return out


def runs_and_loads(base):
    found = {}

    def add(job, day, place):
        if day is not None:
            found.setdefault((job, day), [0, 0, 0])[place] += 1

    for r in rows(base, "run_log"):
        if r["job"] in ("daily_chart_extract", "daily_chart_load", "weekly_chart_extract_load"):
            ends = r["interval_end_ts"] or r["logical_ts"]
            seoul = (ends.astimezone(dt.timezone.utc) if ends.tzinfo else ends) + dt.timedelta(hours=9)
            add(r["job"], seoul.date(), 0)
            if r["state"] == "success":
                add(r["job"], seoul.date(), 1)
    for r in rows(base, "chart_responses"):
        if r["chart"] == "daily" and guard(r)[0]:
            add("daily_chart_extract", load_date(r["target_dt"]), 2)
    for job, table in (("daily_chart_load", "daily_boxoffice"), ("weekly_chart_extract_load", "weekly_boxoffice")):
        for r in rows(base, table):
            add(job, load_date(r["load_dt"]), 2)
    return [(*key, *n, (n[1] > 0) == (n[2] > 0)) for key, n in found.items()]


def charted_codes(base):
    daily, weekly = ({r["movieCd"] for r in rows(base, f"{c}_boxoffice") if r["movieCd"]} for c in ("daily", "weekly"))
    return [(c, c in daily, c in weekly) for c in daily | weekly]

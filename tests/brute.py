"""Plain-Python versions of the text rules, for checking the Spark jobs row by row."""

import os
import re

import pandas as pd

from tonality.functions.porter import stem

SPECIAL = re.compile(r"[^A-Za-z0-9 \t\n\x0b\f\r]")
WS_RUN = re.compile(r"[ \t\n\x0b\f\r]+")


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def tokens(s):
    if s is None:
        return None
    return [t for t in SPECIAL.sub("", s).lower().split(" ") if t != ""]


def kept(s, stops):
    t = tokens(s)
    return None if t is None else [x for x in t if x not in stops]


def words(arr):
    out = []
    for t in arr or []:
        out += [w for w in WS_RUN.split(t) if w]
    return out


def complete(df):
    return df[df.sentiment.notna() & df.title.notna() & df.body.notna()]


def model_text(title, body, stops):
    ts = [stem(t) for t in kept(title, stops) or []]
    bs = [stem(t) for t in kept(body, stops) or []]
    return " ".join(ts) + " " + " ".join(bs)

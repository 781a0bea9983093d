"""A plain-Python reading of the export format, record by record, for checking the CSV source."""

import re

INT = re.compile(r"[+-]?[0-9]+")


def parse_export(text):
    """Records (sentiment, title, text) of one export file's text; the header is skipped."""
    records, fields, cur = [], [], []
    quoted = in_quotes = False
    saw_any = False
    i, n = 0, len(text)

    def end_field():
        s = "".join(cur)
        fields.append(None if s == "" else s)

    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
                i += 1
                continue
            cur.append(c)
            i += 1
            continue
        if c == '"' and not cur and not quoted:
            in_quotes = quoted = saw_any = True
        elif c == ",":
            end_field()
            cur, quoted, saw_any = [], False, True
        elif c == "\r" and (i + 1 == n or text[i + 1] == "\n"):
            pass
        elif c == "\n":
            end_field()
            records.append((fields, saw_any))
            fields, cur, quoted, saw_any = [], [], False, False
        else:
            cur.append(c)
            saw_any = True
        i += 1
    end_field()
    records.append((fields, saw_any))
    out = []
    for k, (fs, any_char) in enumerate(records):
        if k == 0 or not any_char:
            continue
        fs = fs + [None, None, None]
        s = fs[0]
        v = int(s) if s is not None and INT.fullmatch(s) and -2**31 <= int(s) < 2**31 else None
        out.append((v, fs[1], fs[2]))
    return out

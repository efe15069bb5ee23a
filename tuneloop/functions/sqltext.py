"""Statement text normalisation and the reading of simple statement shapes.

``normalize_sql`` is a chain of JVM regular expressions; ``read_access`` is a
small per-statement helper used once per distinct normalised pattern, never
per execution.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r"'[^']*+(?:''[^']*+)*+'"

# Normalisation steps, in order: (pattern, replacement). The first reads strings and
# comments from left to right, so neither is looked for inside the other.
NORMALIZE_STEPS = [
    (rf"(?s)({_STRING})|/\*.*?\*/", "$1"),                    # block comments
    (rf"(?:\b[Nn])?{_STRING}", "?"),                          # string literals, optional N prefix
    (r"(?<![\w@#$.])(?:0[xX][0-9A-Fa-f]+|(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)(?![\w.])", "?"),  # numbers
    (r"\(\s*\?(?:\s*,\s*\?)*\s*\)", "(?)"),                   # a list of only literals
]


def normalize_sql(text: Column) -> Column:
    """Normalised pattern of a statement: literals become ?, case and spacing are folded."""
    out = text
    for pattern, repl in NORMALIZE_STEPS:
        out = F.regexp_replace(out, pattern, repl)
    out = F.lower(out)
    out = F.regexp_replace(out, r"\s+", " ")
    return F.regexp_replace(out, r"^\s+|[\s;]+$", "")


def normalize_sql_text(text: str | None) -> str | None:
    """The same normalisation for one Python string (used to check the column version)."""
    if text is None:
        return None
    out = text
    for pattern, repl in NORMALIZE_STEPS:
        out = re.sub(pattern, repl.replace("$1", r"\1"), out)
    out = out.lower()
    out = re.sub(r"\s+", " ", out)
    return re.sub(r"^\s+|[\s;]+$", "", out)


# --- reading access patterns from a normalised statement -------------------------------------

_IDENT = r"(?:\[[^\]]+\]|[a-z_][\w$#]*)"
_QUAL = rf"(?:{_IDENT}\.)?{_IDENT}"
_TABLE = rf"(?:{_IDENT}\.)*{_IDENT}"
_KEYWORDS = {"select", "from", "where", "join", "inner", "left", "right", "on", "and", "or", "group",
             "order", "by", "top", "as", "desc", "asc", "in", "between", "case", "when", "then",
             "else", "end", "count", "sum", "min", "max", "avg", "set", "values", "into", "insert",
             "update", "delete", "not", "null", "is", "like", "exists", "distinct", "having"}


def _name(ident: str) -> str:
    return ident[1:-1] if ident.startswith("[") else ident


def _split_top(text: str, sep: str = ",") -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def _column_refs(expr: str):
    """Column references in an expression, as (qualifier or None, column)."""
    refs = []
    for m in re.finditer(rf"({_IDENT})\s*\.\s*({_IDENT})|({_IDENT})", expr):
        if m.group(3):
            word = m.group(3)
            if (word in _KEYWORDS or expr[:m.start()].endswith("@")
                    or expr[m.end():].lstrip().startswith("(")):
                continue
            refs.append((None, _name(word)))
        else:
            refs.append((_name(m.group(1)), _name(m.group(2))))
    return refs


class _Access:
    def __init__(self):
        self.eq, self.ranges, self.sort, self.outputs, self.written = [], [], [], [], []

    @staticmethod
    def add(lst, item):
        if item not in lst:
            lst.append(item)


def _split_and(cond: str) -> list[str]:
    # BETWEEN x AND y is one predicate: protect its AND before splitting.
    protected = re.sub(r"\bbetween\s+(\S+)\s+and\s+", r"between \1 &&& ", cond)
    return [p.strip().replace("&&&", "and") for p in re.split(r"\band\b", protected) if p.strip()]


def read_access(pattern: str | None):
    """Per table of a normalised statement: kind, equality, range, sort, output and written columns.

    Reads AND-only SELECT (with inner joins, grouping and ordering), INSERT ...
    VALUES, UPDATE ... SET ... WHERE and DELETE ... WHERE. Anything else (OR,
    subqueries, procedure calls, SELECT *) is returned unsupported, with a reason:
    one row for each table it names, or one without a table. Names are as written, lower case; tables are unqualified.
    """
    if pattern is None:
        return []
    s = pattern.strip()

    def unsupported(reason, table=None):
        named = [_last(t) for t in re.findall(rf"\b(?:from|join|into|update)\s+({_TABLE})", s)]
        return [dict(table=t, kind=s.split(" ", 1)[0] if s else None, equality=[], ranges=[], sort=[],
                     outputs=[], written=[], supported=False, reason=reason)
                for t in ([table] if table else list(dict.fromkeys(named)) or [None])]

    if len(re.findall(r"\bselect\b", s)) > 1 or re.search(r"\(\s*select\b", s):
        return unsupported("subquery")
    if re.search(r"\bor\b", s):
        return unsupported("or")
    if re.match(r"(exec|execute)\b", s):
        return unsupported("procedure")
    top = r"(?:top\s*\(?\s*\?\s*\)?\s*)?"
    m = re.fullmatch(rf"insert\s+into\s+({_TABLE})\s*\((.*?)\)\s*values\s*\(.*\)", s)
    if m:
        acc = _Access()
        for col in _split_top(m.group(2)):
            acc.add(acc.written, _name(col.strip()))
        return [_row(_last(m.group(1)), "insert", acc)]
    m = re.fullmatch(rf"update\s+{top}({_TABLE})\s+set\s+(.*?)(?:\s+where\s+(.*))?", s)
    if m:
        table, acc = _last(m.group(1)), _Access()
        for item in _split_top(m.group(2)):
            lhs, _, rhs = item.partition("=")
            acc.add(acc.written, _name(lhs.strip().split(".")[-1]))
            for _, c in _column_refs(rhs):
                acc.add(acc.outputs, c)
        reason = _where(m.group(3) or "", acc, lambda q: True)
        return [_row(table, "update", acc, reason)]
    m = re.fullmatch(rf"delete\s+{top}from\s+({_TABLE})(?:\s+where\s+(.*))?", s)
    if m:
        acc = _Access()
        reason = _where(m.group(2) or "", acc, lambda q: True)
        return [_row(_last(m.group(1)), "delete", acc, reason)]
    m = re.fullmatch(rf"select\s+{top}(.*?)\s+from\s+(.*?)(?:\s+where\s+(.*?))?"
                     r"(?:\s+group\s+by\s+(.*?))?(?:\s+order\s+by\s+(.*?))?", s)
    if not m:
        return unsupported("shape")
    select_list, from_part, where, group, order = m.groups()
    tables = {}   # alias -> table
    first = None
    joins = re.split(r"\s+(?:inner\s+|left\s+(?:outer\s+)?|right\s+(?:outer\s+)?)?join\s+", from_part)
    on_conds = []
    for i, j in enumerate(joins):
        jm = re.fullmatch(rf"({_TABLE})(?:\s+(?:as\s+)?({_IDENT}))?(?:\s+on\s+(.*))?", j.strip())
        if not jm or (i > 0 and not jm.group(3)):
            return unsupported("join")
        table = _last(jm.group(1))
        alias = _name(jm.group(2)) if jm.group(2) and jm.group(2) != "on" else table
        tables[alias] = table
        tables.setdefault(table, table)
        first = first or table
        if jm.group(3):
            on_conds.append(jm.group(3))
    access = {t: _Access() for t in dict.fromkeys(tables.values())}

    def owner(q):
        return tables.get(q, first) if q else first

    if select_list.strip() == "*" or re.search(r"(^|,)\s*(\w+\.)?\*\s*(,|$)", select_list):
        return unsupported("select_star", first)
    for item in _split_top(select_list):
        expr = re.sub(rf"\s+as\s+{_IDENT}$", "", item)
        for q, c in _column_refs(expr):
            _Access.add(access[owner(q)].outputs, c)
    for cond in on_conds:
        for part in _split_and(cond):
            for q, c in _column_refs(part):
                _Access.add(access[owner(q)].outputs, c)
    reason = None
    if where:
        reason = _where_multi(where, access, owner)
    if group:
        for q, c in _column_refs(group):
            _Access.add(access[owner(q)].outputs, c)
    elif order:
        selected = {re.sub(r".*\s+as\s+", "", i).strip() for i in _split_top(select_list) if " as " in i}
        for item in _split_top(order):
            om = re.fullmatch(rf"({_QUAL})(?:\s+(asc|desc))?", item.strip())
            if not om:
                continue
            q, _, c = om.group(1).rpartition(".")
            c = _name(c)
            if not q and c in selected:
                continue
            acc = access[owner(_name(q) if q else None)]
            if all(c != k for k, _ in acc.sort):
                acc.sort.append((c, om.group(2) == "desc"))
    return [_row(t, "select", a, reason) for t, a in access.items()]


def _last(table: str) -> str:
    return _name(re.findall(_IDENT, table)[-1])


def _where(cond: str, acc: _Access, _owner) -> str | None:
    return _where_multi(cond, {None: acc}, lambda q: None)


def _where_multi(cond: str, access: dict, owner) -> str | None:
    for part in _split_and(cond):
        m = re.fullmatch(rf"({_QUAL})\s*(=|<>|!=|>=|<=|>|<|\bin\b|\bbetween\b|\blike\b)\s*(.*)", part)
        if not m:
            return "predicate"
        q, _, c = m.group(1).rpartition(".")
        acc = access[owner(_name(q) if q else None)]
        c, op, rhs = _name(c), m.group(2), m.group(3).strip()
        rhs_refs = [r for r in _column_refs(rhs) if rhs and not rhs.startswith(("?", "@", "("))]
        if op == "=" and rhs_refs:
            _Access.add(acc.outputs, c)
            for rq, rc in rhs_refs:
                _Access.add(access[owner(rq)].outputs, rc)
        elif op in ("=", "in"):
            _Access.add(acc.eq, c)
        elif op in ("<>", "!="):
            _Access.add(acc.outputs, c)
        else:
            _Access.add(acc.ranges, c)
    return None


def _row(table, kind, acc: _Access, reason=None):
    return dict(table=table, kind=kind, equality=acc.eq, ranges=acc.ranges,
                sort=[{"name": n, "descending": d} for n, d in acc.sort],
                outputs=acc.outputs, written=acc.written, supported=reason is None, reason=reason)

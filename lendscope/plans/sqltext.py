"""Building blocks of the reference SQL that states what the jobs return.

The reference SQL is plain analytic SQL over the input tables (as views of
the same names). It restates each result independently of the Spark code
and is used by the test-suite to check the jobs; the engine never runs it.
"""

from __future__ import annotations

from lendscope.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
WHITE_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_MONTH_NAMES = (
    "['january','february','march','april','may','june','july','august',"
    "'september','october','november','december']"
)


def nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def decimal(expr: str) -> str:
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_NUM}') AND isfinite({value}) THEN {value} END"


def amount(col: str) -> str:
    bare = f"replace(replace({col}, '$', ''), ',', '')"
    return f"COALESCE({decimal(strip(bare))}, 0.0)"


def sector(col: str) -> str:
    head = f"split_part({strip(col)}, '.', 1)"
    return (
        f"CASE WHEN {col} IS NULL OR length({head}) < 2 OR starts_with({head}, '0') "
        f"THEN 'Unknown' ELSE substr({head}, 1, 2) END"
    )


def state(col: str) -> str:
    u = f"upper({strip(col)})"
    return f"CASE WHEN length({u}) = 2 THEN {u} ELSE 'Unknown' END"


def status(col: str) -> str:
    u = f"upper({strip(col)})"
    return (
        f"CASE WHEN contains({u}, 'CHGOFF') OR contains({u}, 'DEFAULT') THEN 'default' "
        f"WHEN contains({u}, 'P I F') OR contains({u}, 'PIF') OR contains({u}, 'PAID') "
        f"THEN 'paid-in-full' ELSE 'current' END"
    )


def term(col: str) -> str:
    s = strip(col)
    return f"COALESCE(CAST(trunc({decimal(s)}) AS INTEGER), 60)"


def _ymd(y: str, m: str, d: str) -> str:
    return (
        f"TRY_CAST(try_strptime(lpad({y}, 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' "
        f"|| lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE)"
    )


def _group(s: str, pattern: str, i: int) -> str:
    return f"regexp_extract({s}, '{pattern}', {i})"


def _form(s: str, pattern: str, y: int, m: int, d: int) -> str:
    ymd = _ymd(_group(s, pattern, y), _group(s, pattern, m), _group(s, pattern, d))
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN {ymd} END"


def date(col: str) -> str:
    s = strip(col)
    f1 = _form(s, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3)
    f2 = _form(s, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2)
    p3 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
    yy = f"regexp_extract({s}, '{p3}', 3)"
    mon3 = f"list_position({_MONTHS}, lower(regexp_extract({s}, '{p3}', 2)))"
    year3 = f"(CASE WHEN CAST({yy} AS INTEGER) <= 68 THEN '20' ELSE '19' END || {yy})"
    f3 = f"CASE WHEN regexp_full_match({s}, '{p3}') THEN {_ymd(year3, mon3, _group(s, p3, 1))} END"
    p4 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
    mon4 = f"list_position({_MONTHS}, lower(regexp_extract({s}, '{p4}', 2)))"
    f4 = f"CASE WHEN regexp_full_match({s}, '{p4}') THEN {_ymd(_group(s, p4, 3), mon4, _group(s, p4, 1))} END"
    p5 = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
    hh, mi, ss = (f"CAST({_group(s, p5, i)} AS INTEGER)" for i in (4, 5, 6))
    ymd5 = _ymd(_group(s, p5, 1), _group(s, p5, 2), _group(s, p5, 3))
    f5 = (
        f"CASE WHEN regexp_full_match({s}, '{p5}') AND {hh} < 24 AND {mi} < 60 AND {ss} < 60 "
        f"THEN {ymd5} END"
    )
    f6 = _form(s, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3)
    f7 = _form(s, r"^(\d{4})(\d{2})(\d{2})$", 1, 2, 3)
    p8 = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"
    name = f"lower(regexp_extract({s}, '{p8}', 1))"
    mon8 = (
        f"CASE WHEN list_position({_MONTH_NAMES}, {name}) > 0 THEN list_position({_MONTH_NAMES}, {name}) "
        f"WHEN list_position({_MONTHS}, {name}) > 0 THEN list_position({_MONTHS}, {name}) END"
    )
    f8 = f"CASE WHEN regexp_full_match({s}, '{p8}') THEN {_ymd(_group(s, p8, 3), mon8, _group(s, p8, 2))} END"
    f10 = _form(s, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1)
    return f"COALESCE({f1}, {f2}, {f3}, {f4}, {f5}, {f6}, {f7}, {f8}, {f10})"


SCAN_COLUMNS = [
    "BorrName", "Program", "GrossApproval", "NaicsCode",
    "BorrState", "TermInMonths", "ApprovalDate", "LoanStatus",
]

SCAN_SQL = "SELECT loan_id, " + ", ".join(f"{nulled(c)} AS {c}" for c in SCAN_COLUMNS) + " FROM loan_extract"

CLEANSED_SQL = f"""SELECT loan_id,
  COALESCE(BorrName, 'Unknown Borrower') AS borr_name,
  COALESCE(Program, '7A') AS program,
  {amount('GrossApproval')} AS loan_amount,
  {sector('NaicsCode')} AS naics_sector,
  {state('BorrState')} AS state,
  {term('TermInMonths')} AS term_months,
  {date('ApprovalDate')} AS approval_date,
  {status('LoanStatus')} AS status
FROM ({SCAN_SQL}) scan"""

LOANS_SQL = f"SELECT * FROM ({CLEANSED_SQL}) cleansed WHERE approval_date IS NOT NULL"


def with_loans(body: str) -> str:
    """``body`` with a ``loans`` CTE holding the cleansed loans."""
    return f"WITH loans AS ({LOANS_SQL})\n{body}"


PD_SQL = """1.0 / (1.0 + exp(-(
    COALESCE((SELECT coefficient FROM risk_model WHERE feature = 'intercept'), 0.0)
  + COALESCE((SELECT coefficient * ({amount} - center) / spread FROM risk_model WHERE feature = 'loan_amount'), 0.0)
  + COALESCE((SELECT coefficient * ({term} - center) / spread FROM risk_model WHERE feature = 'term_months'), 0.0)
  + COALESCE((SELECT coefficient FROM risk_model WHERE feature = 'naics_sector_' || {sector}), 0.0)
  + COALESCE((SELECT coefficient FROM risk_model WHERE feature = 'state_' || {state}), 0.0))))"""


def pd_sql(amount: str, term: str, sector: str, state: str) -> str:
    return PD_SQL.format(amount=amount, term=term, sector=sector, state=state)


def with_scored(body: str) -> str:
    """``body`` with ``loans`` and ``scored`` (loans plus predicted_pd, expected_loss) CTEs."""
    p = pd_sql("l.loan_amount", "l.term_months", "l.naics_sector", "l.state")
    return (
        f"WITH loans AS ({LOANS_SQL}),\n"
        f"scored AS (SELECT l.*, {p} AS predicted_pd, {p} * l.loan_amount AS expected_loss FROM loans l)\n"
        f"{body}"
    )


SEGMENT_STATS_SQL_BODY = """SELECT naics_sector, state, total_loans, total_portfolio_amount, total_expected_loss,
  defaulted_loans, resolved_loans,
  CASE WHEN resolved_loans > 0 THEN CAST(defaulted_loans AS DOUBLE) * 100.0 / resolved_loans ELSE 0.0 END
    AS observed_default_rate_pct,
  total_portfolio_amount / total_loans AS avg_loan_size,
  CASE WHEN total_portfolio_amount <> 0 THEN total_expected_loss * 100.0 / total_portfolio_amount END
    AS expected_loss_ratio_pct
FROM (SELECT naics_sector, state, count(*) AS total_loans,
    sum(loan_amount) AS total_portfolio_amount, sum(expected_loss) AS total_expected_loss,
    count(*) FILTER (WHERE status = 'default') AS defaulted_loans,
    count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) AS resolved_loans
  FROM scored GROUP BY naics_sector, state) g"""

SCORECARD_SQL_BODY = """SELECT naics_sector, state, total_loans,
  round_even(total_portfolio_amount * 100, 0) / 100 AS total_portfolio_amount,
  round_even(total_expected_loss * 100, 0) / 100 AS total_expected_loss,
  defaulted_loans, resolved_loans,
  round_even(observed_default_rate_pct * 100, 0) / 100 AS observed_default_rate_pct,
  round_even(avg_loan_size * 100, 0) / 100 AS avg_loan_size,
  round_even(expected_loss_ratio_pct * 100, 0) / 100 AS expected_loss_ratio_pct,
  CASE WHEN observed_default_rate_pct > 13 OR total_expected_loss >= thr THEN 'Tighten'
       WHEN observed_default_rate_pct < 6 THEN 'Grow' ELSE 'Maintain' END AS recommended_action
FROM (SELECT *, CASE WHEN count(*) OVER () <= 10 THEN 1e9
                     ELSE quantile_cont(total_expected_loss, 0.9) OVER () END AS thr
      FROM segments) s"""


def with_scorecard(body: str) -> str:
    """``body`` with ``loans``, ``scored``, ``segments`` and ``scorecard`` CTEs."""
    return with_scored(
        f", segments AS ({SEGMENT_STATS_SQL_BODY}),\nscorecard AS ({SCORECARD_SQL_BODY})\n{body}"
    )

"""Domain constants: code tables, labels and fixed value lists of the ledger data.

Values are data (Korean labels as they appear in the exports), so they are kept verbatim.
"""

from __future__ import annotations

# Source of a merged ledger line.
SOURCE_JOURNAL = "분개장"
SOURCE_CARD_MISSING = "카드미반영"

# Source types derived from source and slip number: journal VAT slips (slip number >= 50000), journal plain
# slips, unbooked card uses.
SOURCE_TYPE_VAT = "분개장(vat)"
SOURCE_TYPE_PLAIN = "분개장(일반)"
SOURCE_TYPE_CARD = "카드미반영"
SOURCE_TYPES = [SOURCE_TYPE_VAT, SOURCE_TYPE_PLAIN, SOURCE_TYPE_CARD]
VAT_SLIP_NO_MIN = 50000

# Profit-and-loss classes.
CLASS_REVENUE = "매출"
CLASS_COST = "매출원가"
CLASS_EXPENSE = "판관비"
CLASS_NONOP_INCOME = "영업외수익"
CLASS_NONOP_EXPENSE = "영업외비용"
EXPENSE_CLASSES = [CLASS_EXPENSE, CLASS_COST, CLASS_NONOP_EXPENSE]

# Evidence codes and their names, in the listed order (evidence_order 1..10).
EVIDENCE_NAMES = [
    (0.0, "수기"),
    (1.0, "현금조정"),
    (5.0, "결산분개"),
    (40.0, "원천세"),
    (86.0, "세금계산서"),
    (87.0, "영세율"),
    (88.0, "카드"),
    (88.5, "카드미반영"),
    (89.0, "현금영수증"),
    (90.0, "통장자동"),
]
EVIDENCE_CODES = [code for code, _ in EVIDENCE_NAMES]
EV_TAX_INVOICE = 86.0
EV_ZERO_RATE = 87.0
EV_CARD = 88.0
EV_CARD_MISSING = 88.5
EV_CASH_RECEIPT = 89.0
EV_BANK = 90.0
# Label of evidence outside the listed codes (and of null evidence) in the chart data.
EVIDENCE_OTHER = "기타"
# Label of null evidence in the report tables.
EVIDENCE_NULL_NAME = "nan"

# Weekday names, Monday first.
WEEKDAY_NAMES = ["월", "화", "수", "목", "금", "토", "일"]

# Trader label for a missing counterparty.
TRADER_UNSPECIFIED = "(미지정)"
OTHER_GROUP = "기타"

# Amount buckets of |net_amount|: upper limits and labels in the report tables and in the chart data.
AMOUNT_LIMITS = [100000, 500000, 1000000, 5000000]
AMOUNT_BUCKETS = ["1_10만미만", "2_10~50만", "3_50~100만", "4_100~500만", "5_500만이상"]
AMOUNT_BUCKETS_CHART = ["10만 미만", "10~50만", "50~100만", "100~500만", "500만 이상"]

# Card labels.
CARD_STATUS_NONE = "없음"
CARD_BOOKED = "전표확정"
CARD_EXCLUDED = ["확정제외", "중복전표"]
DEDUCTION_NONDEDUCTIBLE = "불공제"
DEDUCTION_DEDUCTIBLE = "공제"
# Card slip status codes (ty_jungstat) and deduction codes (ty_gongjea) as labels.
CARD_STATUS_LABELS = [(1, "확정가능"), (2, "전표확정"), (3, "확정제외"), (4, "중복전표"), (5, "미추천"), (6, "삭제전표")]
CARD_UNBOOKED_STATUSES = [1, 3, 4, 5]
DEDUCTION_LABELS = [(1, "불공제"), (2, "공제")]

# Names of the journal's evidence codes (no_exter2), of its debit and credit codes (ty_gubn) and of a slip's side (ty_mth).
JOURNAL_EVIDENCE_NAMES = {
    0: "수기입력", 1: "현금조정", 5: "결산분개", 7: "잉여금관련전표", 27: "손익대체분개", 40: "원천세", 86: "과세TI", 87: "영세TI",
    88: "신용카드", 89: "현금영수증", 90: "자동전표-통장", 129: "사업소득지급",
}
DEBIT_CREDIT_NAMES = {1: "매입매출-차변", 2: "매입매출-대변", 3: "일반-차변", 4: "일반-대변"}
SLIP_SIDE_NAMES = {1: "매출", 2: "매입"}
# Types of sales and purchase slips (ty_mth2): name, VAT rate in percent (None: exempt or not fixed), and for purchases whether
# the VAT is deductible (None: no longer in use).
VAT_SLIP_TYPES = [
    (11, "과세", 10, None), (12, "영세", 0, None), (13, "면세", None, None), (14, "건별", 10, None), (15, "종합", None, None),
    (16, "수출", 0, None), (17, "카과", 10, None), (18, "카면", None, None), (19, "카영", 0, None), (21, "전자", 10, None),
    (22, "현과", 10, None), (23, "현면", None, None), (24, "현영", 0, None), (25, "매세", 10, None),
    (51, "과세", 10, True), (52, "영세", 0, True), (53, "면세", None, False), (54, "불공", 10, False), (55, "수입", 10, True),
    (56, "금전", None, None), (57, "카과", 10, True), (58, "카면", None, False), (59, "카영", 0, True), (60, "면건", None, False),
    (61, "현과", 10, True), (62, "현면", None, False),
]

# Payment means of the payment-mix chart.
PAYMENT_MEANS = [(88.0, "카드"), (89.0, "현금영수증"), (86.0, "세금계산서")]

# Anomaly kinds and remark texts.
KIND_AMOUNT = "금액이상"
KIND_NEGATIVE = "마이너스"
KIND_SURGE = "급증"
KIND_DROP = "급감"
KIND_FREQUENCY = "빈도이상"
KIND_STOPPED = "중단"
REMARK_NEGATIVE = "비용 계정에서 음수 (환불?)"

# Raw-journal rules: closing / transfer evidence codes that are dropped, inventory-closing code.
JOURNAL_DROP_EVIDENCE = [7, 27]
JOURNAL_INVENTORY_CLOSING = 5
# Inventory account prefixes (first three digits of cd_acctit): 146-159 and 162-172.
INVENTORY_PREFIXES = [str(p) for p in list(range(146, 160)) + list(range(162, 173))]
# Inventory prefix -> cost-of-sales account it is costed to.
INVENTORY_COST_CODES = [("146", "45101"), ("150", "45501"), ("152", "45301"), ("153", "45401")]
# Cost-of-sales prefixes.
COST_PREFIXES = ["451", "452", "453", "454", "455"]
# key_gr -> (P&L class, sort order) for P&L groups.
KEY_GROUP_CLASSES = [
    (14, CLASS_REVENUE, 1),
    (15, CLASS_COST, 2),
    (16, CLASS_COST, 2),
    (17, CLASS_COST, 2),
    (18, CLASS_COST, 2),
    (19, CLASS_EXPENSE, 3),
    (20, CLASS_NONOP_INCOME, 4),
    (21, CLASS_NONOP_EXPENSE, 5),
]
BALANCE_SHEET_GROUPS = [1] + list(range(3, 14))
SLIP_TYPE_VAT = "매입매출"
SLIP_TYPE_PLAIN = "일반"

# Income-statement class order codes (ord_lcate) per P&L item.
INCOME_ITEM_ORDER = [
    (CLASS_REVENUE, "010"),
    (CLASS_COST, "020"),
    (CLASS_EXPENSE, "030"),
    (CLASS_NONOP_INCOME, "040"),
    (CLASS_NONOP_EXPENSE, "050"),
]
STATEMENT_TOLERANCE = 100

# Company types by the share of slips per evidence code, first match wins.
COMPANY_TYPES = [(90, 50.0, "은행자동이체형"), (88, 35.0, "신용카드형"), (86, 30.0, "세금계산서형")]
COMPANY_KIND = [(1, "개인"), (0, "법인")]

# Ledger file names: result_YYYY_vNN_yyyyMMdd_HHmmss.json
FILE_NAME_PATTERN = r"^result_(\d{4})_v(\d+)_(\d{8}_\d{6})\.json$"

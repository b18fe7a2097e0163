"""Dictionaries and thresholds of the mart, kept as plain configuration."""

from __future__ import annotations

from dataclasses import dataclass, field

# Issue-tag dictionary: tag code (text) -> label, codes 1-42 and 44-46.
# Spelling, case and spacing of the labels are part of the output.
TAG_LABELS: dict[str, str] = {
    "1": "Delay",
    "2": "Rejection",
    "3": "Cancellation",
    "4": "Missing Item",
    "5": "Billing/Others",
    "6": "Z Logistics",
    "7": "Poor Quality",
    "8": "Referral",
    "9": "Promo",
    "10": "Card/Netbanking",
    "11": "PayTM",
    "12": "Mobikwik",
    "13": "FND",
    "14": "Others",
    "15": "Modifications",
    "16": "Z Query",
    "17": "Order Status",
    "18": "Social",
    "19": "Crystal",
    "20": "Websupport",
    "21": "Instructions",
    "22": "FSSAI-PoorQuality",
    "23": "TreatsMissing",
    "24": "GST",
    "25": "Wrongorder",
    "26": "CDP1",
    "27": "not_dispatched",
    "28": "Instructions_not_followed",
    "29": "wallet_issue",
    "30": "RiderBehaviour",
    "31": "DCissue",
    "32": "RunnerTips",
    "33": "PackagingIssue",
    "34": "CC_Pilot",
    "35": "PiggyBank",
    "36": "ArrangeAMeal",
    "37": "pickupconfusion",
    "38": "PaytmRefundIssue",
    "39": "PaytmcashbackIssue",
    "40": "Cashback Issue",
    "41": "Health Issue",
    "42": "Tamper Proof Packaging",
    "44": "WRONG ORDER - NO INVOICE",
    "45": "WRONG ORDER - FOOD AND INVOICE DO NOT MATCH",
    "46": "WRONG ORDER - FOOD AND INVOICE MATCH",
}

# The bot's "another issue" node, with two spaces before the colon; it is
# kept as an intent and renamed to CHAT_WITH_US.
ANOTHER_ISSUE_NODE = "CHAT_WITH_US  :-I have another issue"
CHAT_WITH_US = "CHAT_WITH_US"
HELP_WITH_ORDER = "HELP_WITH_ORDER"
CONNECT_TO_AGENT = "Connect to an agent"

# Bot nodes that express a support intent, in the order the job lists them.
INTENT_NODES: tuple[str, ...] = (
    "WHERE_IS_MY_ORDER",
    "OTHER_ISSUES",
    "INCORRECT_ORDER",
    "POOR_QUALITY",
    "ORDER_CANCELLATION",
    "CANT_FIND_MY_ORDER",
    "DELIVERY_INSTRUCTION_OTHER",
    "COOKING_INSTRUCTION_OTHER",
    "ORDER_SPILLED",
    "FOOD_NOT_DELIVERED",
    "BILLING_ISSUES",
    "PAYMENT_REFUND_QUERY",
    "MODIFY_ORDER",
    "REFERRAL_ISSUES",
    "ISSUE_WITH_VALET",
    "POOR_QUANTITY",
    "VALET_NOT_ASSIGNED",
    "CANCELLATION_FEE_REASON",
    "PROMO_CODE_ISSUES",
    "ORDER_CANCELLATION_REASON",
    ANOTHER_ISSUE_NODE,
    "REFUND_QUERY",
    "ZOMATOGOLD_ISSUES",
    "OTOF_ORDER_QUERY",
    "OTOF_ORDER_ISSUES",
    "ISSUE_WITH_RECEIVED_ORDER",
)

# Order-stage labels.
BEFORE_ACCEPTANCE = "before acceptance"
AFTER_REJECTION = "after rejection"
AFTER_DELIVERY = "after delivery(before rejection or no rejection)"
AFTER_ACCEPTANCE_BEFORE_DDT = "after acceptance before ddt"
AFTER_DDT_BEFORE_EDT = "after ddt before edt"
AFTER_EDT_BEFORE_DELIVERY = "after edt before delivery"
BEFORE_RIDER = "after acceptance and before rider assignment"
BEFORE_ARRIVAL = "after rider assignment and before fe arrival"
BEFORE_PICKUP = "after fe arrival before pickup"
AFTER_PICKUP_BEFORE_DDT = "after pickup before ddt"

# SLA breach labels, in rule order.
ACCEPTANCE_BREACH = "acceptance_breach"
FE_ASSIGNMENT_BREACH = "fe_assignment_breach"
FE_ARRIVAL_BREACH = "fe_arrival_breach"
KPT_BREACH = "kpt_breach"
EDT_BREACH = "edt_breach"
NO_BREACH = "No-breach"


@dataclass(frozen=True)
class ChatFilter:
    """Chats handled by this agent id or in this status are left out."""

    bot_agent_id: int = 1
    excluded_status: int = 2


@dataclass(frozen=True)
class OrderRules:
    """Thresholds of the order-stage and SLA rules."""

    rejected_status: int = 7
    accept_within_s: int = 120
    assign_within_s: int = 300
    pickup_grace_min: int = 2


@dataclass(frozen=True)
class ValueBands:
    """Paid-amount bands: fixed upper bands, then equal-width bands below."""

    width: int = 50
    edges: tuple[int, ...] = (400, 600, 1000)


@dataclass(frozen=True)
class DelayBands:
    """Breach-delay bands: `bands` half-open bands of `step_s` seconds."""

    step_s: int = 300
    bands: int = 6


@dataclass(frozen=True)
class QualityRules:
    """Tolerances of the daily quality report."""

    duplicate_tolerance: int = 500
    freshness_cutoff_s: int = 86388
    chat_within_s: int = 3600
    rating_within_s: int = 7200
    max_missing_pct: int = 40


@dataclass(frozen=True)
class JobConfig:
    """The scheduled job: window length, lookback and destination table."""

    num_days: int = 2
    lookback_days: int = 60
    destination: str = "support_chat_mart"
    chats: ChatFilter = field(default_factory=ChatFilter)
    orders: OrderRules = field(default_factory=OrderRules)
    values: ValueBands = field(default_factory=ValueBands)
    delays: DelayBands = field(default_factory=DelayBands)
    quality: QualityRules = field(default_factory=QualityRules)


DEFAULT_JOB = JobConfig()

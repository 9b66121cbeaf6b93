"""Word lists used by the default text labellers.

The sentiment lists hold words of feeling and judgement only. Words that describe
the reported problem itself (broken, cracked, missing, late) are left out on
purpose: a caller who reports a broken item and ends the call satisfied had a
positive call, so the problem description must not pull the label down.
"""

from __future__ import annotations

# Words that express a favourable feeling or judgement. Words of mere courtesy, such as
# thanks, are left out: callers use them whatever the call was like.
POSITIVE_WORDS = [
    "amazed", "amazing", "appreciate", "appreciated", "awesome", "best", "brilliant", "cheerful",
    "delighted", "delightful", "easy", "excellent", "exceptional", "fantastic", "fast", "fixed",
    "flawless", "friendly", "generous", "glad", "good", "gorgeous", "grateful", "great", "happy",
    "helped", "helpful", "impressed", "impressive", "incredible", "kind", "love", "loved", "lovely",
    "marvellous", "nice", "outstanding", "patient", "perfect", "perfectly", "phenomenal", "pleasant",
    "pleased", "quick", "recommend", "relieved", "resolved", "satisfied", "smooth", "sorted", "splendid",
    "superb", "terrific", "thankful", "thorough", "thrilled", "wonderful",
]

# Words that express an unfavourable feeling or judgement.
NEGATIVE_WORDS = [
    "abysmal", "angry", "annoyed", "annoying", "appalled", "appalling", "atrocious", "awful", "bad",
    "badly", "betrayed", "cheated", "disappointed", "disappointing", "disappointment", "disaster",
    "disgrace", "disgraceful", "disgusted", "disgusting", "dissatisfied", "dreadful", "exhausting",
    "frustrated", "frustrating", "frustration", "fuming", "furious", "garbage", "hate", "hated", "hopeless",
    "horrendous", "horrible", "horribly", "ignored", "incompetent", "inexcusable", "infuriating",
    "insulted", "insulting", "irritated", "irritating", "joke", "livid", "lousy", "mess", "miserable",
    "misled", "nightmare", "offensive", "outraged", "outrageous", "painful", "pathetic", "poor",
    "regret", "ridiculous", "rubbish", "rude", "scam", "shameful", "shocking", "stressful",
    "terrible", "unacceptable", "unhappy", "unhelpful", "unprofessional", "upset", "upsetting", "useless",
    "waste", "wasted", "worse", "worst",
]

# Tokens that flip the polarity of a lexicon word up to three tokens after them in
# the same sentence. Any token ending in "n't" negates as well.
NEGATORS = [
    "barely", "cannot", "hardly", "neither", "never", "no", "nobody", "none", "nor",
    "not", "nothing", "nowhere", "without",
]

# Cue phrases per support category, keyed by category name. Phrases are matched on
# whole tokens of the lower-cased customer text; the category whose cue occurs
# first in the call wins, and the declared category order breaks ties.
CATEGORY_CUES = {
    "Order Status": [
        "order status", "status of my order", "status of order", "where is my order", "where my order", "where's my order",
        "on order", "my order yet", "my order ships", "my order ship", "order number", "placed an order",
        "an order", "order been", "order gone", "order go out", "order left", "processing", "pending",
        "hasn't shipped", "not shipped", "when will it ship",
    ],
    "Product Issue": [
        "stopped working", "not working", "isn't working", "doesn't work", "does not work", "won't turn on",
        "won't start", "won't charge", "came apart", "fell apart", "broke", "broken", "cracked", "damaged",
        "dead", "defect", "defective", "dented", "died", "faulty", "leak", "leaking", "leaks", "loose",
        "malfunction", "malfunctioning", "noise", "overheats", "ripped", "scratched", "shattered", "smashed",
        "snapped", "torn",
    ],
    "Return or Exchange": [
        "bring back", "bring it back", "different size", "exchange", "exchanged", "exchanging", "give it back",
        "return", "returned", "returning", "returns", "send back", "send it back", "sent it back", "swap",
        "swapped", "too big", "too small", "wrong size",
    ],
    "Billing or Refund": [
        "bill", "billed", "billing", "card", "charge", "charged", "charges", "debited", "fee", "fees", "invoice",
        "money back", "overcharged", "paid", "payment", "receipt", "refund", "refunded", "refunds", "statement",
    ],
    "Shipping or Tracking": [
        "carrier", "courier", "deliver", "delivered", "deliveries", "delivery", "driver", "in transit", "package",
        "parcel", "shipment", "shipping", "showed up", "tracking",
    ],
    "Loyalty or Rewards": [
        "coupon", "gift card", "loyalty", "member", "membership", "points", "reward", "rewards", "voucher",
    ],
    "Product Inquiry": [
        "available in", "before i buy", "before buying", "come with", "comes with", "compatible", "difference between",
        "dimensions", "do you have", "do you sell", "does it", "does the", "how big", "how much is", "in stock", "included",
        "what size", "warranty", "which of the", "which one", "waterproof", "wondering whether", "wondering if",
    ],
    "Cancellation": [
        "call off", "cancel", "canceled", "cancellation", "canceling", "cancelled", "cancelling", "end my",
        "subscription", "stop my", "unsubscribe",
    ],
    "Feedback or Complaint": [
        "as advertised", "as described", "complain", "complaint", "compliment", "described on", "feedback", "manager",
        "suggestion", "supervisor", "treated",
    ],
    "Website Issue": [
        "basket", "browser", "checkout", "error message", "log in", "logged out", "login", "my cart", "password",
        "sign in", "site", "the app", "the page", "web site", "website", "your app",
    ],
}

"""Status codes and other values logged by the source systems. Strings are always matched exactly."""

# Chat message statuses in lifecycle order. The first is logged in lowercase.
MESSAGE_STAGES = ("sent", "DELIVERED", "READ", "REPLIED")

# Statuses indicating that the borrower saw the message.
MESSAGE_SEEN_STATUSES = ("READ", "REPLIED")

# Status of a delivered SMS and disposition of an answered call.
SMS_DELIVERED = "DELIVERED"
CALL_ANSWERED = "ANSWERED"

# Visit outcomes included in counts: the borrower was met, was not home, or has moved.
VISIT_MET = "MET"
VISIT_DOOR_LOCKED = "DOOR_LOCKED"
VISIT_SHIFTED = "SHIFTED"
VISIT_OUTCOMES = (VISIT_MET, VISIT_DOOR_LOCKED, VISIT_SHIFTED)

# Intent labels that the voice bot assigns to a conversation.
INTENTS = ("pay", "later", "dispute", "refuse", "wrong_number")

# Keywords to match in field agents' remarks.
REMARK_KEYWORDS = ("promise", "dispute", "moved", "refused", "paid")

# Report labels for subtotals and null categories.
ALL_LABEL = "(all)"
NULL_LABEL = "(none)"

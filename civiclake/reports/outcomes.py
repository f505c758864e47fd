"""Rule-based classification of request outcomes from the agency's free-text resolution description."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import (
    mean_hours_from_total,
    micros_to_close,
    most_frequent,
    share_within,
    total_micros,
)

_AUXILIARY_VERBS_PATTERN = (
    r"(?:(?:was|were|is|are|has|have|had|will|may|could|can|not|yet|be|been) ){0,4}"
)

# Maps each outcome to a regex of the phrases that indicate it, matched against lowercase text.
OUTCOME_PHRASES = {
    "fixed": r"put (?:\w+ ){1,2}right|repaired|fixed|corrected|resolved|restored|cleaned|cleared|removed|replaced"
    r"|(?:fix|repair|correct|resolve|restore|clean|clear|remove|replace) (?:it|them|the|this)"
    rf"|(?:took|taken?) (?:\w+ )?(?<!no )(?:action|steps)|action {_AUXILIARY_VERBS_PATTERN}taken"
    rf"|(?:work|repairs?) {_AUXILIARY_VERBS_PATTERN}(?:accepted|completed|made|done)|(?:completed|made) (?:the )?(?:work|repairs?)",
    "temporary_fix": r"safe for now|temporar(?:y|ily)|works list|(?:scheduled|planned) for (?:later )?repair",
    "warning": r"warnings?|warned|notice to",
    "penalty": r"(?:a|the|no) fine|fined|summons(?:es)?|penalty|(?:found|issued?) a (?:breach|violation|ticket)"
    rf"|(?:violations?|tickets?) {_AUXILIARY_VERBS_PATTERN}issued",
    "nothing_found": r"(?:saw|found|observed) no(?:thing)?(?! one)|unfounded|not (?:find|see|observe|confirm)"
    rf"|no (?:evidence|signs?|breach|violations?(?! {_AUXILIARY_VERBS_PATTERN}issued))|nothing {_AUXILIARY_VERBS_PATTERN}(?:found|seen|observed)",
    "no_action": r"took no (?:\w+ )?action|action (?:was|is) not (?:necessary|needed|required)"
    rf"|no (?:\w+ )?action {_AUXILIARY_VERBS_PATTERN}(?:necessary|needed|required|taken)",
    "gone_on_arrival": r"had (?:left|gone)|(?:was|were) gone|no longer (?:there|present)",
    "no_access": r"(?:could not|unable to|not able to) (?:get in|enter|gain (?:access|entry)|access)|no access"
    r"|(?:no one|nobody) (?:was )?(?:at )?(?:home|answered)|(?:access|entry) was (?:denied|refused)",
    "settled_by_caller": r"in order again|(?:caller|tenant|complainant) (?:confirmed|withdrew|cancell?ed)",
    "duplicate": r"duplicate|already (?:holds|has|received) a (?:report|request|complaint)|already (?:been )?reported",
    "referred": r"(?:outside|not (?:with)?in|(?:not (?:fall )?)?under) (?:\w+ ){1,4}(?:remit|jurisdiction)"
    r"|referred|forwarded|transferred|where to turn",
    "too_few_details": r"details were too few|(?:insufficient|not enough) (?:\w+ )?(?:details?|information)"
    r"|(?:could not|unable to) locate",
    "still_pending": r"(?:planned|scheduled) (?:a visit|an inspection)|will (?:inspect|investigate)|under review",
}
NO_ANSWER = "no_answer"
UNRECOGNIZED = "unrecognized"

# Replacement outcomes for phrases that are negated or refer to the future. Such matches are ignored if not listed.
_NEGATED_OUTCOMES = {
    "fixed": "not_fixed",
    "temporary_fix": "not_fixed",
    "warning": "no_action",
    "penalty": "no_action",
}
_FUTURE_OUTCOMES = dict.fromkeys(
    [*_NEGATED_OUTCOMES, "referred", "still_pending"], "still_pending"
)
# These outcomes apply only if the description matches no other outcome.
_LOW_PRIORITY_OUTCOMES = ("no_action", "still_pending")

_NEGATION_PATTERN = (
    r"no|not|never|nothing|none|nobody|neither|nor|without|unable|(?:failed|refused) to"
)
_FUTURE_PATTERN = r"will|shall|may|might|would|should|must|if|to be|(?:plans?|needs?|going|scheduled|ordered|told|asked) to"
_CLAUSE_BREAK_PATTERN = (
    r"[.,;:!?]|\b(?:but|however|although|because|so|since|as|when|after|who|which)\b"
)
# Negation scope spans a few words and stops at "and"; future scope also covers coordinated verbs.
_PREFIX_PATTERN = rf"(?:(?:{_NEGATION_PATTERN})(?: (?!and )\w+){{0,4}}?|(?:{_FUTURE_PATTERN})(?: (?!was |were |has )\w+){{0,4}}?) "
_SUFFIX_PATTERN = r" (?:(?:was|were|is|are|has|have|could) (?:not|never)|(?:will|may)(?: not)?(?= (?:be|follow)\b))"


def classify_outcome(
    description_col: str, phrases: Mapping[str, str] = OUTCOME_PHRASES
) -> Column:
    """Classify a description by its first high-priority outcome, falling back to the first low-priority one.

    The first match is used because later sentences only add detail. Each phrase is checked for negation
    and future cues within its clause.
    """
    expanded_text = F.regexp_replace(
        F.lower(description_col), r"n['’]t\b|(?<=\bcan)not\b", " not"
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.regexp_replace(expanded_text, _CLAUSE_BREAK_PATTERN, " . "),
            r"[^\p{L}\p{N}.]+",
            " ",
        )
    )
    match_pattern = rf"\b((?:{_PREFIX_PATTERN})??)({'|'.join(phrases.values())})((?:{_SUFFIX_PATTERN})?)\b"

    def classify_match(match: Column) -> Column:
        phrase = F.regexp_extract(match, match_pattern, 2)
        context = F.regexp_replace(match, match_pattern, "$1 $3")
        candidates = []
        for outcome, pattern in phrases.items():
            # Some phrases, such as "no evidence", already contain a negation; for those, check only the context.
            cue_text = match if outcome in _NEGATED_OUTCOMES else context
            is_negated, is_future = (
                cue_text.rlike(rf"\b(?:{cue})\b")
                for cue in (_NEGATION_PATTERN, _FUTURE_PATTERN)
            )
            label = (
                F.when(is_negated, _NEGATED_OUTCOMES.get(outcome))
                .when(is_future, _FUTURE_OUTCOMES.get(outcome))
                .otherwise(outcome)
            )
            candidates.append(F.when(phrase.rlike(rf"\A(?:{pattern})\z"), label))
        return F.coalesce(*candidates)

    def select_outcome(outcomes: Column) -> Column:
        high_priority = F.filter(
            outcomes, lambda outcome: ~outcome.isin(*_LOW_PRIORITY_OUTCOMES)
        )
        return F.coalesce(
            F.get(high_priority, 0),
            F.get(F.array_compact(outcomes), 0),
            F.lit(UNRECOGNIZED),
        )

    # Binding the outcomes through `transform` parses the description once, however often they are referenced.
    outcomes = F.transform(
        F.regexp_extract_all(normalized_text, F.lit(match_pattern), 0), classify_match
    )
    is_blank = F.isnull(description_col) | F.lower(description_col).rlike(
        r"\A[^\p{L}\p{N}]*+(?:n\W+a\W*)?\z"
    )
    return F.when(is_blank, NO_ANSWER).otherwise(
        F.transform(F.array(outcomes), select_outcome)[0]
    )


def outcome_groups(
    silver: DataFrame, phrases: Mapping[str, str] = OUTCOME_PHRASES
) -> DataFrame:
    """Aggregate requests, closures, share of agency closures, mean hours and top description per agency and outcome.

    Descriptions are mostly boilerplate, so each distinct one is classified once per agency. The most frequent
    'unrecognized' description shows which phrase to add next.
    """
    description_stats = silver.groupBy(
        "nm_agency", F.col("nm_resolution_description").alias("answer")
    ).agg(
        F.count("*").alias("requests"),
        F.count("dt_closed").alias("closed"),
        total_micros(micros_to_close()).alias("micros"),
    )
    outcome_stats = description_stats.groupBy(
        "nm_agency", classify_outcome("answer", phrases).alias("outcome")
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum("closed").alias("closed"),
        mean_hours_from_total(F.sum("micros"), F.sum("closed")).alias("mean_hours"),
        most_frequent("answer", "requests").alias("usual_answer"),
    )
    share = share_within("closed", "nm_agency").alias("share_of_closed")
    return outcome_stats.select(
        "nm_agency",
        "outcome",
        "requests",
        "closed",
        share,
        "mean_hours",
        "usual_answer",
    )

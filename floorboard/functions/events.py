"""Business rules for events. They expect the conformed columns returned by ``Sources``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names in the log, and the groups they are reported under.
WEB_LEAD = "web lead"
ROUTER_CALL = "router call"
TRANSFER_OUT = "transfer out"
TRANSFER_IN = "transfer in"
CREDIT_PULL = "credit pull"
PITCH = "pitch"
NEW_LEAD_EVENTS = (WEB_LEAD, ROUTER_CALL)
LEAD_WORK_EVENTS = (CREDIT_PULL, PITCH, "follow up", "voicemail")
ORDER_EVENTS = ("appraisal order", "initial scrub cleared")

ACTIVITY_METRICS = ("net_web_leads", "net_router_leads", "opens", "pitches", "aos")
ACTIVITY_SCHEMA = ", ".join(f"{metric} bigint" for metric in ACTIVITY_METRICS)


def has_event_name(*event_names: str) -> Column:
    """Return whether the event's name is one of ``event_names``."""
    return F.col("event_name").isin(*event_names)


def activity_increments() -> dict[str, Column]:
    """Return an event's contribution to each of the five activity metrics.

    A transfer decrements the sender's lead count and increments the receiver's. An event with a
    null channel counts as neither a web lead nor a router lead.
    """
    is_web = F.col("marketing_channel") == "web"
    is_transfer_out = has_event_name(TRANSFER_OUT)

    def net_lead_delta(in_channel: Column, new_lead_event: str) -> Column:
        increment = F.when(in_channel & has_event_name(new_lead_event, TRANSFER_IN), 1)
        return increment.when(in_channel & is_transfer_out, -1).otherwise(0)

    def event_indicator(*event_names: str) -> Column:
        return F.when(has_event_name(*event_names), 1).otherwise(0)

    return {
        "net_web_leads": net_lead_delta(is_web, WEB_LEAD),
        "net_router_leads": net_lead_delta(~is_web, ROUTER_CALL),
        "opens": event_indicator(CREDIT_PULL),
        "pitches": event_indicator(PITCH),
        "aos": event_indicator(*ORDER_EVENTS),
    }


def activity_sums() -> list[Column]:
    """Return aggregate expressions that sum the five activity metrics over events."""
    return [
        F.sum(increment).alias(metric)
        for metric, increment in activity_increments().items()
    ]


def earliest_event(event_names: tuple[str, ...], *columns: str) -> Column:
    """Aggregate to a struct of the timestamp, id and ``columns`` of the earliest matching event.

    Timestamp ties are broken by event id.
    """
    return F.min(
        F.when(
            has_event_name(*event_names), F.struct("event_dtm", "event_id", *columns)
        )
    )

"""Column expressions: JVM-side building blocks that stay inside codegen."""

from hubpulse.functions.event_fields import (
    bot_flag, date_key, iso_instant, payload_fields, quality_reason, week_start,
)
from hubpulse.functions.nested import json_object, typed_object

__all__ = ["bot_flag", "date_key", "iso_instant", "json_object", "payload_fields", "quality_reason", "typed_object",
           "week_start"]

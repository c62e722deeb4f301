"""Topic sources and sinks: envelopes, JSON payloads, changelog tables."""

"""Tables updated incrementally by Structured Streaming between nightly refreshes."""

"""Writers for the job's stores, in their file forms.

Every writer is replay-safe: a write unit (a batch id) owns its own
partition of the output folder and a repeated write replaces it, so a
micro-batch that Structured Streaming runs again after a failure leaves the
store as it was.
"""

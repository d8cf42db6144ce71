"""Tables updated incrementally by Structured Streaming as reports, files and forecasts arrive.

Reports can arrive months late and be corrected at any time, so no query here sets a watermark:
late rows are never dropped, and results do not depend on arrival order or batch boundaries.
"""

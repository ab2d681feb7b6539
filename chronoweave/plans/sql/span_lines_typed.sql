-- Span lines that are JSON objects, read with the declared schema.
{{span_events}}

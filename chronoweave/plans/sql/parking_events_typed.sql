-- Both topics' records with JSON object payloads, typed.
{{parking_events}}

SELECT * FROM time_ranges WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND "end" >= "start"

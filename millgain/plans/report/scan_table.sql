SELECT ts, tag, value FROM input_tags

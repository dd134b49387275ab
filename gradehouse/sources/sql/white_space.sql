-- The characters that trimming drops, as one string.
SELECT string_agg(chr(point::INTEGER), '') AS characters
FROM unnest(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) t(point)

-- The staged lines, with whether the comment holds anything but Unicode white space.
SELECT *, regexp_matches(comment, '[^\pZ\t-\r\x85]') IS TRUE AS commented FROM stg_player_box

-- Each div and span with the positions of its tags and the text after each tag. An element ends
-- where the count of open elements of its name, or of open divs, falls below its own.
WITH pages AS (
    SELECT DISTINCT seq, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '', 'g'),
        '</?[a-zA-Z](?:"[^"]*"|''[^'']*''|[^>])*>[^<]*'
    ) AS pieces
    FROM product_pages
), tags AS (
    SELECT seq, place,
           regexp_extract(piece, '^<(?:"[^"]*"|''[^'']*''|[^>])*>') AS tag,
           piece[length(tag) + 1:] AS text_after,
           lower(regexp_extract(piece, '^<(/?\w+)', 1)) AS name
    FROM (SELECT seq, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM pages)
)
SELECT seq, place, name, text_after,
       trim(regexp_extract(tag, '\s(?i:id)=("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS id,
       regexp_split_to_array(
           trim(regexp_extract(tag, '\s(?i:class)=("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''), '\s+'
       ) AS classes,
       sum((name = 'div')::INT - (name = '/div')::INT) OVER so_far AS open_divs,
       sum((name = 'span')::INT - (name = '/span')::INT) OVER so_far AS open_spans
FROM tags
WINDOW so_far AS (PARTITION BY seq ORDER BY place)

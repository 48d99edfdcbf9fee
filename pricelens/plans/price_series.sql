-- Each product's points in detail order.
SELECT title, source, CAST(count(*) AS INTEGER) AS n_points,
       list({'download': download, 'price': price, 'availability': availability, 'id': id}
            ORDER BY download ASC NULLS LAST, availability ASC NULLS LAST, id) AS points
FROM price_history GROUP BY title, source

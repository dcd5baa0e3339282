SELECT * FROM joined WHERE day BETWEEN DATE '2020-12-30' AND DATE '2021-01-05'

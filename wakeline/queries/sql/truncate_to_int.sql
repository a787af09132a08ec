SELECT seq, whole(width) AS width, whole(length) AS length, whole(to_bow) AS to_bow,
       whole(to_stern) AS to_stern, whole(to_port) AS to_port, whole(to_starboard) AS to_starboard,
       whole(heading) AS heading
FROM normalised

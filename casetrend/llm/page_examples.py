"""Web pages with their main text marked by hand, to train the extraction of main texts.

All pages are made up. They show common ways to build a page: with elements that
say what they hold, with plain boxes named by class or id, and with tables.
"""

from __future__ import annotations

PAGES = """
<body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>About us</a></li></ul></nav><div class="ad">Buy two lamps and get one free.</div><article data-main><h1>A bridge for the old town</h1><p>The council voted on Monday to build a new bridge. Work starts in May and will take two years.</p><p>Not all agree.</p><p>"We need a ferry, not a bridge," said a shop owner near the river.</p></article><footer>&copy; Town News. All rights reserved.</footer></body>

<body><header><a href=/>The Daily Post</a><p>News since 1901</p></header><nav><a href=/x>Sport</a> <a href=/y>Culture</a></nav><main data-main><h1>Rain ends the long drought</h1><p>After nine dry weeks, rain fell over the whole valley.</p><h2>What farmers say</h2><p>Most of them are glad. Some fear floods.</p><ul><li>Wheat: saved</li><li>Grapes: lost</li></ul></main><aside><h3>Most read</h3><ul><li><a href=/1>Ten soups for winter</a></li><li><a href=/2>The best bikes</a></li></ul></aside><footer><p>Imprint</p><p>Privacy</p></footer></body>

<body><div id="header"><div class="logo">Garden Blog</div><div class="menu"><a href=/1>Start</a><a href=/2>Archive</a></div></div><div id="content" data-main><h2>How to cut roses</h2><p>Cut them in spring, just above a bud that points outwards.</p><p>Use sharp, clean tools.</p><blockquote>A blunt knife does more harm than frost.</blockquote></div><div id="sidebar"><h4>Tags</h4><p><a href=/t>roses</a> <a href=/u>soil</a></p></div><div id="footer">Powered by a small server.</div></body>

<body><div class="cookie-notice">We use cookies to improve this site. <button>Accept</button></div><div class="navbar"><ul><li><a href=/>Start</a></li></ul></div><div class="post"><div class="post-body entry-content" data-main><h1>Ein Tag am Meer</h1><p>Wir fuhren früh los und waren gegen Mittag am Strand.</p><p>Das Wasser war kalt.</p></div><div class="share-buttons"><a href=/f>Share</a> <a href=/t>Tweet</a></div><div class="comments"><h3>2 comments</h3><div class="comment"><p>Lovely story, thank you! I was there last year and it rained all week.</p></div><div class="comment"><p>When will you go again?</p></div><form><label>Your name</label><button>Send</button></form></div></div></body>

<body><article data-main><header><h1>The price of bread</h1></header><p>Bread costs a third more than last year. Bakers blame the price of grain, and millers blame the weather.</p><aside data-other class="related"><h3>Related</h3><a href=/r>Why milk is cheap</a></aside><p>In June a loaf cost two coins.</p><figure><img src=b.png><figcaption>A baker in his shop</figcaption></figure><p>Ask again in a year.</p><section data-other class="comments" id="comments"><h2>Readers write</h2><p>My baker is cheaper than yours, and his bread is better too.</p></section></article><footer>Contact | Terms</footer></body>

<body><table><tr><td class="leftmenu"><a href=1>Home</a><br><a href=2>Links</a></td><td class="maintext" data-main><p>This page tells the history of our village from its first mention to the present day.</p><p>The church was built in 1312 and burnt down twice.</p></td><td class="banner">Cheap flights! Click here!</td></tr></table><div class="copyright">Last changed in 2004</div></body>

<body><form class="search"><label>Search</label><select><option>All</option><option>News</option></select><button>Go</button></form><nav class="breadcrumbs"><a href=/>Home</a> &gt; <a href=/s>Science</a></nav><article data-main><h1>Les oiseaux du lac</h1><p>Chaque automne, des milliers d'oiseaux se posent sur le lac.</p><p>Ils restent trois jours.</p><p>Puis ils repartent vers le sud, en longues lignes bruyantes.</p></article><section class="newsletter"><p>Sign up for our weekly letter and never miss a story.</p></section><footer><ul><li><a href=/c>Contact</a></li></ul></footer></body>

<body><div class="wrapper"><div class="top-banner advert">Only today: half price on all shoes.</div><div class="article-text" data-main><p>The train left without them. For a while nobody spoke.</p><p>Then it began to snow.</p><p>Yes.</p><p>They walked back to the village, where the inn was closed, and knocked at the first door with a light behind it.</p></div><div class="pagination"><a href=2>Next page</a></div><div class="widget"><h3>Archive</h3><a href=3>May</a> <a href=4>June</a></div></div></body>

<body><header><nav><ul><li><a href=/1>Shop</a></li><li><a href=/2>Help</a></li></ul></nav></header><section role="main" data-main><h1>Care for your kettle</h1><ol><li>Fill it with water and one spoon of vinegar.</li><li>Boil it.</li><li>Rinse it twice.</li></ol><pre>water 1 l, vinegar 10 ml</pre></section><aside class="ads"><p>New kettles in all colours, now with free delivery to your home.</p></aside><footer>Company No. 12345</footer></body>

<body><nav><a href=/1>Uno</a></nav><!-- ad --><div class="ads">Compre ahora y pague en mayo.</div><article data-main><h1>El mercado de los martes</h1><p><b>Fruta, pan y queso.</b><br>Cada martes la plaza se llena de gente.</p><p>Hay de todo.</p><table><tr><th>Queso</th><td>12</td></tr><tr><th>Pan</th><td>2</td></tr></table></article><div class="disqus" id="comments"><p>Me gusta mucho este mercado, voy todas las semanas.</p></div><footer>Aviso legal</footer></body>

<body><div id="nav"><a href=/1>Forum</a></div><div id="main" data-main><h1>Repairing a wooden chair</h1><p>You need glue, a clamp and a free evening. Take the loose leg out and clean the joint.</p><h3>Glue</h3><p>Any wood glue will do</p></div><div id="related-posts"><h3>You may also like</h3><ul><li><a href=/1>Repairing a table</a></li><li>A short guide to glue</li></ul></div><div id="popup" class="modal"><p>Subscribe now and read all stories without adverts for one month.</p></div></body>

<body><nav><ul><li><a href=/a>a</a></li></ul></nav><div class="ad">The new car. Drive it today.</div><article data-main><h1>x7 %% 99 ##</h1><p>12 ## 44 $$ 81 %% 3 && 7 ** 12 ## 99</p><p>Of. The.</p><p>nothing more was ever said about it</p></article><footer>&copy; example &middot; The end of the page.</footer></body>

<body><header class="site-header"><h1>Weather Today</h1><p>All about rain, wind and sun, every day of the year.</p></header><div class="alert notice"><p>Our office is closed on Friday. We are back on Monday morning.</p></div><div class="story content" data-main><h2>Storm on the coast</h2><p>The storm reached the coast at night and tore off twelve roofs.</p><p>No one was hurt.</p></div><footer class="site-footer"><p>This site is run by volunteers. Write to us if you find a mistake.</p></footer></body>

<body><div class="login"><form><label>User</label><label>Password</label><button>Log in</button></form></div><main><article data-main><p>Short news: the museum opens again on Sunday.</p></article><article data-main><p>Entry is free until noon.</p></article></main><aside class="sidebar"><p>Follow us, like us and tell your friends about this page.</p></aside></body>

<body><menu><li><a href=/1>Index</a></li></menu><p data-main>A page needs no boxes at all. This one is plain text from top to bottom, as pages were in the early years.</p><p data-main>It has two paragraphs.</p><address>Written by nobody in particular</address></body>

<body><h1 data-main>Plain page</h1><p data-main>It was written by hand and has neither menu nor footer, only this text about the sea.</p><h2 data-main>The sea</h2><p data-main>It is deep.</p><hr></body>

<body><nav><ul><li><a href=/1>Menu</a></li><li><a href=/2>More</a></li></ul></nav><article data-main><h1>Only a headline</h1></article><footer>All rights reserved</footer></body>

<body><nav><ul><li><a href=/1>Menu</a></li></ul></nav><div class="error"><p>Page not found</p></div><footer>All rights reserved</footer></body>
"""


def labelled_pages() -> list[str]:
    """One string per page. The attribute ``data-main`` marks main text, ``data-other`` what doesn't belong to it."""
    return PAGES.strip().split("\n\n")
